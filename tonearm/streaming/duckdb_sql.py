"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from tonearm.listening.duckdb_sql import MUSIC_PLAYS, RECORDINGS
from tonearm.plans.duckdb_sql import LISTENING_REPORT
from tonearm.traffic.duckdb_sql import ARTIST_VIEWS, SEARCHES, TIMESTAMPED_LINES

LISTENING_REPORT_STREAM = LISTENING_REPORT

PLAY_DEDUP_STREAM = "SELECT DISTINCT * EXCLUDE (seq) FROM plays"

LOG_ARCHIVE_STREAM = "SELECT ingest_ts::DATE AS log_date, line FROM access_log"

GENRE_DAILY_LISTENING_STREAM = f"""
SELECT played_at::DATE AS play_date, genre_name, count(*) AS plays,
       count(*) FILTER (skipped) AS skips, sum(ms_played)::BIGINT AS ms_played
FROM ({MUSIC_PLAYS}) LEFT JOIN ({RECORDINGS}) USING (track_id) LEFT JOIN genres USING (genre_id)
WHERE played_at IS NOT NULL GROUP BY ALL
"""

USAGE_EVENT_STREAM = f"""
SELECT seq, 'search' AS event, query, NULL::VARCHAR AS artist FROM ({SEARCHES})
UNION ALL
SELECT seq, 'artist_view', NULL, term FROM ({ARTIST_VIEWS})
"""

VISITOR_SESSIONS_STREAM = """
WITH paused AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY client_ip ORDER BY requested_at)
              AS pause
    FROM app_requests
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND)
              OVER (PARTITION BY client_ip ORDER BY requested_at) AS number
    FROM paused
)
SELECT client_ip, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS requests, count(*) FILTER (kind = 'search') AS searches,
       count(*) FILTER (kind = 'artist') AS artist_pages
FROM numbered GROUP BY client_ip, number
"""

TRENDING_ARTISTS_STREAM = f"""
WITH windowed AS (
    SELECT artist_id,
           time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM ({ARTIST_VIEWS})
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id))::INTEGER
           AS rank,
       artist_id, artist_name, count(*) AS views
FROM windowed JOIN artists USING (artist_id)
GROUP BY window_start, artist_id, artist_name QUALIFY rank <= 10
"""

ERROR_RATE_WINDOWS_STREAM = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (status NOT LIKE '2%') AS not_ok,
       count(*) FILTER (status LIKE '5%') AS server_errors,
       server_errors / requests AS error_rate, server_errors * 10 >= requests AS alert
FROM ({TIMESTAMPED_LINES}) GROUP BY window_start
"""

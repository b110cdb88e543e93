"""DuckDB SQL reference implementations of the listening queries."""

from tonearm.functions.duckdb_sql import (
    hours,
    name_key,
    rank_query,
    truncate_text,
    strip,
)
from tonearm.schemas import ARTIST_FIELD, AUDIO_FEATURES, TRACK_FIELD

_HH_MM_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HH_MM_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HH_MM_PATTERN})?)?"


def decoded_fields_sql(payload: str) -> str:
    """Build the SELECT list for the ``decoded`` flag and the report fields of a JSON payload."""
    valid_json = f"if(json_valid({payload}), {payload}, NULL)"

    def typed_field(name: str, json_types: str, sql_type: str) -> str:
        value = f"try_cast(json_extract_string({valid_json}, '$.{name}') AS {sql_type})"
        return f"if(json_type({valid_json}, '$.{name}') IN ({json_types}), {value}, NULL) AS {name}"

    def string_field(name: str) -> str:
        return typed_field(name, "'VARCHAR'", "VARCHAR")

    return f"""
    coalesce(json_type({valid_json}) = 'OBJECT', false) AS decoded, {string_field("ts")},
    {typed_field("ms_played", "'BIGINT', 'UBIGINT'", "BIGINT")}, {string_field(ARTIST_FIELD)},
    {string_field(TRACK_FIELD)}, {string_field("platform")}, {typed_field("skipped", "'BOOLEAN'", "BOOLEAN")},
    {string_field("episode_name")}
    """


FEED_COLUMNS = f"""
coalesce(ts, '') AS played,
coalesce(nullif({TRACK_FIELD}, ''), nullif(episode_name, ''), 'Unknown') AS title,
coalesce({ARTIST_FIELD}, '') AS artist, round(coalesce(ms_played, 0) / 1000)::BIGINT AS seconds,
coalesce(skipped, false) AS skipped
"""

ALL_PLAYS = rf"""
SELECT * REPLACE (coalesce(nullif(platform, ''), 'unknown') AS platform,
                  coalesce(ms_played, 0) AS ms_played, coalesce(skipped, false) AS skipped),
       coalesce({ARTIST_FIELD}, '') AS artist, coalesce({TRACK_FIELD}, '') AS track,
       nullif(track, '') || ' — ' || nullif(artist, '') AS track_label,
       if(regexp_full_match(ts, '{_ISO_TIME_PATTERN}') AND ts NOT LIKE '0000%',
          try_cast(regexp_replace(ts, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), NULL) AS played_at,
       year(played_at)::INTEGER AS play_year, hour(played_at)::INTEGER AS play_hour
FROM plays
"""

MUSIC_PLAYS = f"{ALL_PLAYS} WHERE artist <> '' OR track <> ''"

_LISTENER_PLAYS = (
    f"SELECT * FROM ({MUSIC_PLAYS}) WHERE played_at IS NOT NULL AND username <> ''"
)

RECORDINGS = """
SELECT * FROM tracks WHERE track_id <> '' QUALIFY id = min(id) OVER (PARTITION BY track_id)
"""

PLAYS_CLEAN = f"""
SELECT seq, username, artist, track, platform, ms_played, skipped, played_at, play_year, play_hour
FROM ({MUSIC_PLAYS})
"""

PLAY_FEED = f"SELECT seq, username, {FEED_COLUMNS} FROM plays"

LISTENING_TOTALS = f"""
SELECT (SELECT count(*) FROM plays) AS total_events, {hours("sum(ms_played)")} AS total_hours
FROM ({MUSIC_PLAYS})
"""


def _top_by_play_time_sql(group_col: str) -> str:
    totals_sql = f"""
    SELECT {group_col}, sum(ms_played) AS ms FROM ({MUSIC_PLAYS}) WHERE {group_col} <> '' GROUP BY 1
    """
    return rank_query(totals_sql, f"ms DESC, {group_col}", 10)


TOP_LISTENED_ARTISTS = f"""
SELECT rank, artist, {hours("ms")} AS hours FROM ({_top_by_play_time_sql("artist")})
"""

TOP_LISTENED_TRACKS = f"""
SELECT rank, track_label, {truncate_text("split_part(track_label, ' — ', 1)", 30)} AS short_label,
       {hours("ms")} AS hours
FROM ({_top_by_play_time_sql("track_label")})
"""

HOURS_BY_YEAR = f"""
SELECT play_year, {hours("sum(ms_played)")} AS hours
FROM ({MUSIC_PLAYS}) WHERE played_at IS NOT NULL GROUP BY play_year
"""

PLAYS_BY_HOUR = f"""
SELECT slot::INTEGER AS play_hour, slot || ':00' AS label, count(played_at) AS plays,
       count(played_at) / greatest(max(count(played_at)) OVER (), 1) AS intensity
FROM range(24) clock(slot) LEFT JOIN ({MUSIC_PLAYS}) music ON music.play_hour = slot
GROUP BY slot
"""

TOP_PLATFORMS = rank_query(
    f"SELECT platform, count(*) AS plays FROM ({MUSIC_PLAYS}) GROUP BY 1",
    "plays DESC, platform",
    8,
)

MOST_SKIPPED_ARTISTS = rank_query(
    f"""
    SELECT artist, count(*) AS skips FROM ({MUSIC_PLAYS}) WHERE skipped AND artist <> '' GROUP BY 1
    """,
    "skips DESC, artist",
    10,
)

LISTENER_YEAR_REVIEW = f"""
WITH own AS ({_LISTENER_PLAYS}), by_artist AS (
    SELECT username, play_year, artist, sum(ms_played) AS ms,
           play_year = min(play_year) OVER (PARTITION BY username, artist) AS is_new
    FROM own WHERE artist <> '' GROUP BY username, play_year, artist
), by_track AS (
    SELECT username, play_year, track_label, sum(ms_played) AS ms
    FROM own WHERE track_label IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT DISTINCT username, play_year, dayofyear(played_at) AS number,
           number - dense_rank() OVER (PARTITION BY username, play_year ORDER BY number) AS run
    FROM own
)
SELECT username, play_year, plays, hours, coalesce(artists, 0) AS artists,
       coalesce(new_artists, 0) AS new_artists, top_artist, top_track, longest_streak
FROM (SELECT username, play_year, count(*) AS plays, {hours("sum(ms_played)")} AS hours
      FROM own GROUP BY ALL)
LEFT JOIN (SELECT username, play_year, count(*) AS artists, count(*) FILTER (is_new) AS new_artists,
                  first(artist ORDER BY ms DESC, artist) AS top_artist
           FROM by_artist GROUP BY ALL) USING (username, play_year)
LEFT JOIN (SELECT username, play_year, first(track_label ORDER BY ms DESC, track_label) AS top_track
           FROM by_track GROUP BY ALL) USING (username, play_year)
JOIN (SELECT username, play_year, max(streak)::INTEGER AS longest_streak
      FROM (SELECT username, play_year, run, count(*) AS streak FROM runs GROUP BY ALL)
      GROUP BY ALL) USING (username, play_year)
"""

LISTENING_SESSIONS = f"""
WITH paused AS (
    SELECT *, played_at - lag(played_at) OVER (PARTITION BY username ORDER BY played_at) AS pause
    FROM ({_LISTENER_PLAYS})
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND)
              OVER (PARTITION BY username ORDER BY played_at) AS number
    FROM paused
)
SELECT username, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(*) FILTER (skipped) AS skips, sum(ms_played)::BIGINT AS ms_played,
       count(DISTINCT nullif(artist, '')) AS artists
FROM numbered GROUP BY username, number
"""

LISTENER_COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT username, date_trunc('month', played_at)::DATE AS active_month,
           min(active_month) OVER (PARTITION BY username) AS cohort_month
    FROM ({_LISTENER_PLAYS})
), sizes AS (
    SELECT cohort_month, count(DISTINCT username) AS cohort_size FROM active GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
       cohort_size, count(*) AS active_listeners, count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

ARTIST_MONTHLY_CHART = f"""
WITH sums AS (
    SELECT date_trunc('month', played_at)::DATE AS chart_month, artist,
           sum(ms_played)::BIGINT AS ms_played
    FROM ({MUSIC_PLAYS}) WHERE played_at IS NOT NULL AND artist <> '' GROUP BY ALL
), places AS (
    SELECT *, (row_number() OVER (PARTITION BY chart_month
                                  ORDER BY ms_played DESC, artist))::INTEGER AS rank
    FROM sums
)
SELECT p.chart_month, p.rank, p.artist, p.ms_played, earlier.rank AS previous_rank,
       (count(*) OVER (PARTITION BY p.artist ORDER BY p.chart_month))::INTEGER AS months_on_chart
FROM places p LEFT JOIN places earlier
  ON earlier.artist = p.artist AND earlier.chart_month = p.chart_month - INTERVAL 1 MONTH
WHERE p.rank <= 10
"""

ARTIST_CO_LISTENING = f"""
WITH heard AS (
    SELECT artist, username, count(*) OVER (PARTITION BY artist) AS audience
    FROM ({MUSIC_PLAYS}) WHERE artist <> '' AND username <> '' GROUP BY artist, username
), pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_listeners,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard a JOIN heard b ON a.username = b.username AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.audience, b.audience HAVING count(*) >= 3
)
SELECT artist,
       (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist))::INTEGER
           AS rank,
       other_artist, shared_listeners, similarity
FROM pairs QUALIFY rank <= 10
"""

PLAYS_CATALOG_MATCH = f"""
WITH music AS ({MUSIC_PLAYS}), credited AS (
    SELECT id, {strip("artist_name")} AS credit, {strip("track_name")} AS title
    FROM tracks t JOIN track_artists l ON l.track_id = t.id JOIN artists USING (artist_id)
), matches AS (
    SELECT seq, 'id' AS kind, id FROM music JOIN tracks USING (track_id) WHERE track_id <> ''
    UNION
    SELECT seq, 'name', id FROM music JOIN credited
      ON {name_key("credit")} = {name_key(strip("artist"))}
     AND {name_key("title")} = {name_key(strip("track"))}
    WHERE credit <> '' AND title <> ''
)
SELECT seq, coalesce(kind, 'none') AS match_kind, min(id) AS catalog_id, count(id) AS candidates
FROM music LEFT JOIN matches USING (seq) GROUP BY seq, kind
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY kind) = 1
"""

CATALOG_GAPS = f"""
SELECT artist, track, count(*) AS plays, count(DISTINCT nullif(username, '')) AS listeners,
       {hours("sum(ms_played)")} AS hours
FROM ({MUSIC_PLAYS}) JOIN ({PLAYS_CATALOG_MATCH}) USING (seq)
WHERE match_kind = 'none' GROUP BY artist, track
"""

REPEATED_HISTORY_UPLOADS = """
WITH parsed AS (
    SELECT *, json(if(json_valid(content), content, NULL)) AS compact FROM history_files
    WHERE string_split(file_path, '/')[-1] GLOB 'Streaming_History_Audio_*.json'
)
SELECT file_path, json_array_length(compact)::BIGINT AS events,
       nullif(first(file_path) OVER (PARTITION BY compact ORDER BY modified_at, file_path),
              file_path) AS original_path
FROM parsed WHERE events > 0
"""

GENRE_LISTENING_BY_YEAR = f"""
WITH listed AS (
    SELECT DISTINCT track_id, genre_name FROM tracks JOIN genres USING (genre_id)
    WHERE track_id <> ''
), allotted AS (
    SELECT play_year, genre_name, greatest(ms_played, 0) / count(*) OVER (PARTITION BY seq) AS ms
    FROM ({MUSIC_PLAYS}) LEFT JOIN listed USING (track_id) WHERE played_at IS NOT NULL
)
SELECT play_year, genre_name, count(*) AS plays, sum(ms) / 3600000 AS hours,
       sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY play_year), 0) AS share
FROM allotted GROUP BY play_year, genre_name
"""

_WEIGHTED_FEATURES = ", ".join(
    f"sum({name}::DOUBLE * ms_played) / sum(ms_played) FILTER ({name} IS NOT NULL) AS {name}"
    for name in AUDIO_FEATURES
)

LISTENER_TASTE_PROFILES = f"""
SELECT username, count(*) AS matched_plays, sum(ms_played)::BIGINT AS matched_ms,
       {_WEIGHTED_FEATURES}
FROM plays JOIN ({RECORDINGS}) USING (track_id)
WHERE username <> '' AND ms_played > 0 GROUP BY username
"""

TRACK_COMPLETION_RATES = f"""
SELECT track_id, track_name, duration_ms, count(*) AS plays, count(*) FILTER (skipped) AS skips,
       skips / count(*) AS skip_rate,
       avg(least(greatest(coalesce(ms_played, 0), 0), duration_ms)
           / if(duration_ms > 0, duration_ms, NULL)) AS avg_completion
FROM plays JOIN ({RECORDINGS}) USING (track_id) GROUP BY track_id, track_name, duration_ms
"""

CONCURRENT_LISTENING = f"""
WITH spans AS (
    SELECT username, platform, played_at - to_microseconds(microsecond(played_at) % 1000) AS ends,
           ends - to_milliseconds(ms_played) AS starts
    FROM ({ALL_PLAYS})
    WHERE username <> '' AND played_at IS NOT NULL AND ms_played BETWEEN 1 AND 86400000),
stretches AS (
    SELECT *, date_diff('millisecond', instant,
                        lead(instant) OVER (PARTITION BY username ORDER BY instant)) AS ms
    FROM (SELECT DISTINCT username, unnest([starts, ends]) AS instant FROM spans)),
playing AS (
    SELECT username, instant, ms, count(DISTINCT platform) AS platforms
    FROM stretches JOIN spans USING (username) WHERE starts <= instant AND instant < ends
    GROUP BY ALL)
SELECT username, sum(ms)::BIGINT AS active_ms, sum(if(platforms > 1, ms, 0))::BIGINT AS shared_ms,
       max(platforms)::INTEGER AS peak_platforms,
       min(instant) FILTER (platforms > 1) AS first_shared_at
FROM playing GROUP BY username
"""

NEXT_TRACK_TRANSITIONS = f"""
WITH heard AS (
    SELECT username, played_at, artist, track, min(seq) AS seq FROM ({ALL_PLAYS})
    WHERE username <> '' AND artist <> '' AND track <> '' AND played_at IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT *, lead(artist) OVER own AS next_artist, lead(track) OVER own AS next_track,
           lead(played_at) OVER own AS next_at
    FROM heard WINDOW own AS (PARTITION BY username ORDER BY played_at, seq)),
counted AS (
    SELECT artist, track, next_artist, next_track, count(*) AS transitions,
           count(DISTINCT username) AS listeners
    FROM paired
    WHERE (artist <> next_artist OR track <> next_track)
      AND next_at <= played_at + INTERVAL 30 MINUTE
    GROUP BY ALL)
SELECT artist, track,
       (row_number() OVER (song ORDER BY transitions DESC, next_artist, next_track))::INT AS rank,
       next_artist, next_track, transitions, listeners,
       transitions / sum(transitions) OVER song AS share
FROM counted WINDOW song AS (PARTITION BY artist, track) QUALIFY rank <= 10
"""

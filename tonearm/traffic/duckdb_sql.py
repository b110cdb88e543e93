"""DuckDB reference SQL that defines the expected results of the traffic queries."""

from tonearm.functions.duckdb_sql import name_key, strip
from tonearm.traffic.access_log import LINE_PATTERN

ARTIST_KEYS = f"""
SELECT {name_key("artist_name")} AS name_key, min(artist_id) AS artist_id FROM artists GROUP BY 1
"""

SEARCHES = f"""
SELECT *, {strip("term")} AS query FROM app_requests WHERE kind = 'search' AND query <> ''
"""

ARTIST_VIEWS = f"""
SELECT * FROM app_requests JOIN ({ARTIST_KEYS}) ON {name_key("term")} = name_key
WHERE kind = 'artist'
"""

ACCESS_LOG_PARSE = f"""
SELECT ingest_ts, line, regexp_matches(line, '{LINE_PATTERN}') AS parsed,
       if(parsed, regexp_extract(line, '{LINE_PATTERN}', 1), NULL) AS ip,
       if(parsed, regexp_extract(line, '{LINE_PATTERN}', 2), NULL) AS time_text,
       if(parsed, regexp_extract(line, '{LINE_PATTERN}', 3), NULL) AS request,
       if(parsed, regexp_extract(line, '{LINE_PATTERN}', 4), NULL) AS status,
       status LIKE '2%' AS is_ok
FROM access_log
"""

TIMESTAMPED_LINES = rf"""
SELECT *, try_strptime(time_text[:20], '%d/%b/%Y:%H:%M:%S')
          - to_hours(try_cast(time_text[22:24] AS INTEGER))
          - to_minutes(try_cast(time_text[22] || time_text[25:] AS INTEGER)) AS requested_at
FROM ({ACCESS_LOG_PARSE})
WHERE requested_at IS NOT NULL AND regexp_full_match(
    time_text, '\d\d/[A-Z][a-z][a-z]/\d{{4}}(:[0-5]\d){{3}} [+-]([01]\d|2[0-3])[0-5]\d')
"""

LOG_INGEST_LAG = f"""
SELECT requested_at::DATE AS request_date, count(*) AS lines,
       count(*) FILTER (ingest_ts::DATE <> requested_at::DATE) AS misfiled,
       max(ingest_ts)::DATE AS last_log_date,
       avg(epoch_us(ingest_ts) - epoch_us(requested_at)) / 1e6 AS avg_lag_seconds,
       max(epoch_us(ingest_ts) - epoch_us(requested_at)) / 1e6 AS max_lag_seconds
FROM ({TIMESTAMPED_LINES}) GROUP BY 1
"""

ROUTE_DAILY_TRAFFIC = f"""
SELECT ingest_ts::DATE AS log_date, regexp_extract(request, ' ([^/?]*(/[^/?]*)?)', 1) AS route,
       count(*) AS requests, count(DISTINCT ip) AS visitors,
       count(*) FILTER (status LIKE '2%') AS ok,
       count(*) FILTER (status LIKE '4%') AS client_errors,
       count(*) FILTER (status LIKE '5%') AS server_errors
FROM ({ACCESS_LOG_PARSE}) GROUP BY ALL
"""

LOG_SEARCH_TERMS = f"""
WITH typed AS (
    SELECT ip, ingest_ts,
           [piece[3:] FOR piece IN string_split(request[13:], '&') IF piece LIKE 'q=%'][1] AS value
    FROM ({ACCESS_LOG_PARSE}) WHERE request LIKE 'GET /search?%'
), decoded AS (
    SELECT *, lower({strip("try(url_decode(replace(value, '+', ' ')))")}) AS query
    FROM typed WHERE regexp_full_match(value, '([^%]|%[0-9A-Fa-f]{{2}})*')
)
SELECT query, count(*) AS searches, count(DISTINCT ip) AS visitors,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM decoded WHERE query <> '' GROUP BY query
"""

SEARCH_TO_VIEW_CONVERSION = f"""
SELECT s.seq, s.query, v.seq AS view_seq, v.artist_id,
       (epoch_us(v.requested_at) - epoch_us(s.requested_at)) / 1e6 AS wait_seconds
FROM ({SEARCHES}) s LEFT JOIN ({ARTIST_VIEWS}) v
  ON v.client_ip = s.client_ip
 AND v.requested_at BETWEEN s.requested_at AND s.requested_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY v.requested_at, v.seq) = 1
"""

"""DuckDB reference SQL defining the expected results of the artist queries."""

from tonearm.functions.duckdb_sql import name_key, rounded_mean, truncate_text
from tonearm.schemas import ARTIST_FIELD, AUDIO_FEATURES
from tonearm.traffic.duckdb_sql import ARTIST_KEYS, ARTIST_VIEWS, SEARCHES

_CREDITED_TRACKS = """
SELECT DISTINCT a.*, t.*
FROM track_artists l JOIN artists a USING (artist_id) JOIN tracks t ON t.id = l.track_id
"""

_RANKED_TRACKS = f"""
SELECT *, (row_number() OVER (PARTITION BY artist_id
                              ORDER BY popularity DESC NULLS LAST, id))::INTEGER AS rank
FROM ({_CREDITED_TRACKS}) JOIN genres USING (genre_id)
"""


def _average_sql(column: str, scale: int) -> str:
    return f"{rounded_mean(f'coalesce({column}, 0)', scale)} AS avg_{column}"


ARTIST_SEARCH = rf"""
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY artist_name))::INTEGER AS rank,
       artist_id, artist_name
FROM (SELECT DISTINCT query, '%' || {name_key("query")} || '%' AS pattern FROM ({SEARCHES}))
JOIN (SELECT *, {name_key("artist_name")} AS name_key FROM artists)
  ON name_key ILIKE pattern ESCAPE '\'
QUALIFY rank <= 20
"""

SEARCHES_WITHOUT_HITS = f"""
SELECT query, count(*) AS searches, count(DISTINCT client_ip) AS visitors
FROM ({SEARCHES}) ANTI JOIN ({ARTIST_SEARCH}) USING (query) GROUP BY query
"""

ARTIST_DISCOGRAPHY = f"""
SELECT artist_id, artist_name, rank, id, track_name, album_name,
       coalesce(popularity, 0) AS popularity, duration_ms,
       printf('%d:%02d', floor(coalesce(duration_ms, 0) / 60000)::BIGINT,
              (coalesce(duration_ms, 0) % 60000 + 60000) % 60000 // 1000) AS duration_text,
       danceability, energy, loudness, tempo, valence, acousticness, speechiness,
       instrumentalness, liveness, explicit, genre_name
FROM ({_RANKED_TRACKS})
"""

ARTIST_TOP_TRACKS = f"""
SELECT artist_id, artist_name, rank, id, {truncate_text("track_name", 25)} AS label,
       coalesce(popularity, 0) AS popularity
FROM ({_RANKED_TRACKS}) WHERE rank <= 15
"""

ARTIST_PROFILES = f"""
SELECT artist_id, artist_name, count(*) AS total_tracks,
       {_average_sql("popularity", 1)}, {_average_sql("tempo", 1)},
       {", ".join(_average_sql(feature, 3) for feature in AUDIO_FEATURES)},
       coalesce(string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name)
                FILTER (genre_name <> ''), '') AS genres
FROM ({_RANKED_TRACKS}) GROUP BY artist_id, artist_name
"""

ARTIST_FINGERPRINTS = f"""
SELECT artist_id, artist_name, unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
       unnest(['Energy', 'Danceability', 'Valence', 'Acousticness', 'Speechiness', 'Liveness',
               'Instrumentalness']) AS feature,
       unnest([avg_energy, avg_danceability, avg_valence, avg_acousticness, avg_speechiness,
               avg_liveness, avg_instrumentalness]) AS value
FROM ({ARTIST_PROFILES})
"""

ARTIST_CARDS = f"""
SELECT artist_id, artists.artist_name, upper(left(artists.artist_name, 1)) AS initial, total_tracks,
       total_tracks || if(total_tracks = 1, ' track', ' tracks') AS track_label,
       genres, avg_popularity, track_name AS top_track
FROM artists
LEFT JOIN ({ARTIST_PROFILES}) USING (artist_id)
LEFT JOIN (SELECT artist_id, track_name FROM ({_RANKED_TRACKS}) WHERE rank = 1) USING (artist_id)
"""

ARTIST_PAGE_LOOKUP = f"""
SELECT term, requests, cards.*
FROM (SELECT term, count(*) AS requests FROM app_requests
      WHERE kind = 'artist' AND term IS NOT NULL GROUP BY term)
LEFT JOIN ({ARTIST_KEYS}) known ON {name_key("term")} = name_key
LEFT JOIN ({ARTIST_CARDS}) cards ON cards.artist_id = known.artist_id
"""

ARTIST_DEMAND = f"""
WITH supply AS (
    SELECT artist_id, count(*) AS catalog_rows, max(popularity) AS max_popularity
    FROM track_artists l JOIN tracks t ON t.id = l.track_id GROUP BY artist_id
), viewed AS (
    SELECT artist_id, count(*) AS page_views FROM ({ARTIST_VIEWS}) WHERE term <> '' GROUP BY 1
), heard AS (
    SELECT artist_id, count(*) AS plays, count(DISTINCT nullif(username, '')) AS listeners,
           sum(ms_played)::BIGINT AS ms_played
    FROM plays JOIN ({ARTIST_KEYS}) ON {name_key(ARTIST_FIELD)} = name_key
    WHERE {ARTIST_FIELD} <> '' GROUP BY artist_id
)
SELECT artist_id, artist_name, coalesce(catalog_rows, 0) AS catalog_rows, max_popularity,
       coalesce(page_views, 0) AS page_views, coalesce(plays, 0) AS plays,
       coalesce(listeners, 0) AS listeners, coalesce(ms_played, 0) AS ms_played
FROM artists
LEFT JOIN supply USING (artist_id) LEFT JOIN viewed USING (artist_id)
LEFT JOIN heard USING (artist_id)
"""

ARTIST_COLLABORATIONS = f"""
SELECT a.artist_id, b.artist_id AS other_artist_id, a.artist_name,
       b.artist_name AS other_artist_name, count(*) AS shared_rows,
       count(DISTINCT nullif(a.track_id, '')) AS shared_recordings,
       first(a.track_name ORDER BY a.popularity DESC NULLS LAST, a.id) AS top_track
FROM ({_CREDITED_TRACKS}) a JOIN ({_CREDITED_TRACKS}) b ON a.id = b.id AND a.artist_id < b.artist_id
GROUP BY ALL
"""

ARTIST_COLLAB_COMPONENTS = f"""
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS other
    FROM ({_CREDITED_TRACKS}) a JOIN ({_CREDITED_TRACKS}) b ON a.id = b.id AND a.artist_id <> b.artist_id
), reach AS (
    SELECT artist_id, artist_id AS origin FROM artists
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (artist_id) WHERE origin < other
)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       (SELECT count(*) FROM neighbours n WHERE n.artist_id = labelled.artist_id) AS collaborators
FROM (SELECT artist_id, min(origin) AS component_id FROM reach GROUP BY artist_id) labelled
"""

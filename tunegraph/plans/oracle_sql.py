"""Independent DuckDB SQL for the named queries, used as test oracles.

Each constant is one complete statement over the views ``track_records``,
``annotations`` and ``mismatch_log``.  The SQL works on flat rows with
window functions and list functions; it shares no code with the Spark jobs,
so agreement between the two is evidence that both follow the same rules.
Constants are built from common CTE blocks (cleaning, staging, bulk graph,
merge graph) followed by the query's own SELECT.
"""

from __future__ import annotations

import re

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
HOT_ARTIST = "(SELECT name FROM g_artists WHERE id = 'ARVQ7HOT00C0LLECTV')"

CLEANING_CTES = f"""
latest_tracks AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY file_mtime DESC) AS rn_ FROM track_records)
  WHERE rn_ = 1),
track_status AS (
  SELECT *, CASE
      WHEN track_id IS NULL THEN 'undecodable'
      WHEN coalesce(len(artist_terms), 0) <> coalesce(len(artist_terms_freq), 0)
        OR coalesce(len(artist_terms), 0) <> coalesce(len(artist_terms_weight), 0) THEN 'array_length'
    END AS reason
  FROM latest_tracks),
mismatch_pairs AS (
  SELECT parts[1] AS song_id, parts[2] AS track_id FROM (
    SELECT line, string_split_regex(trim(substr(line, 9, 37)), ' +') AS parts FROM mismatch_log)
  WHERE starts_with(line, 'ERROR: <') AND len(parts) = 2
    AND length(parts[1]) = 18 AND starts_with(parts[1], 'SO')
    AND length(parts[2]) = 18 AND starts_with(parts[2], 'TR')
    AND substr(line, 46, 1) = '>'),
kept AS (
  SELECT t.* EXCLUDE (reason) FROM track_status t
  WHERE t.reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM mismatch_pairs p WHERE p.song_id = t.song_id AND p.track_id = t.track_id)),
latest_docs AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY file_mtime DESC) AS rn_ FROM annotations)
  WHERE rn_ = 1),
doc_status AS (
  SELECT *, CASE
      WHEN track_id IS NULL OR track_id = '' THEN 'no_track'
      WHEN len(list_filter(coalesce(similars, []), lambda p: p IS NULL OR len(p) <> 2)) > 0
        OR len(list_filter(coalesce(tags, []), lambda p: p IS NULL OR len(p) <> 2)) > 0 THEN 'bad_pair'
      WHEN len(list_filter(coalesce(similars, []),
                           lambda p: p[2] IS NULL OR NOT regexp_full_match(p[2], '{_NUMBER}'))) > 0
        OR len(list_filter(coalesce(tags, []),
                           lambda p: p[2] IS NULL OR NOT regexp_full_match(p[2], '{_NUMBER}'))) > 0
        THEN 'bad_number'
    END AS reason
  FROM latest_docs),
docs AS (SELECT * EXCLUDE (reason) FROM doc_status WHERE reason IS NULL),
doc_tags AS (
  SELECT d.path, d.track_id, u.p[1] AS tag, CAST(u.p[2] AS DOUBLE) AS weight
  FROM docs d, unnest(d.tags) AS u(p)),
doc_similars AS (
  SELECT d.track_id AS src, u.p[1] AS dst, CAST(u.p[2] AS DOUBLE) AS weight
  FROM docs d, unnest(d.similars) AS u(p))"""

STAGING_CTES = """
st_artists AS (SELECT DISTINCT artist_id, artist_mbid, artist_7did, artist_name FROM kept),
st_songs AS (SELECT DISTINCT song_id, track_id, title, danceability, duration, energy, loudness FROM kept),
st_albums AS (SELECT DISTINCT release AS album_name FROM kept),
st_years AS (SELECT DISTINCT year FROM kept WHERE year > 0),
st_tags AS (
  SELECT DISTINCT tag FROM (
    SELECT unnest(artist_terms) AS tag FROM kept UNION ALL SELECT tag FROM doc_tags)),
st_sim_artists AS (SELECT DISTINCT src, dst FROM (SELECT artist_id AS src, unnest(similar_artists) AS dst FROM kept)),
st_performs AS (SELECT DISTINCT artist_id AS src, track_id AS dst FROM kept),
st_has_album AS (SELECT DISTINCT artist_id AS src, release AS dst FROM kept),
st_artist_tag AS (
  SELECT DISTINCT src, dst,
         CASE WHEN ftot <> 0 THEN f / ftot END AS frq,
         CASE WHEN wtot <> 0 THEN w / wtot END AS weight
  FROM (SELECT artist_id AS src, unnest(artist_terms) AS dst, unnest(artist_terms_freq) AS f,
               unnest(artist_terms_weight) AS w,
               list_sum(artist_terms_freq) AS ftot, list_sum(artist_terms_weight) AS wtot
        FROM kept)),
st_in_album AS (SELECT DISTINCT track_id AS src, release AS dst FROM kept),
st_sim_songs AS (SELECT src, dst, weight FROM doc_similars),
st_song_tag AS (
  SELECT track_id AS src, tag AS dst, CASE WHEN tot <> 0 THEN weight / tot END AS weight
  FROM (SELECT *, sum(weight) OVER (PARTITION BY path) AS tot FROM doc_tags)
  WHERE tag IS NOT NULL AND tag <> ''),
st_song_year AS (SELECT track_id AS src, year AS dst FROM kept WHERE year <> 0)"""

BULK_CTES = """
n_artists AS (
  SELECT nullif(artist_id, '') AS id, nullif(artist_mbid, '') AS idmb, artist_7did AS id7d,
         nullif(artist_name, '') AS name FROM st_artists),
r_artists AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY idmb NULLS FIRST, id7d NULLS FIRST, name NULLS FIRST) AS rn
  FROM n_artists),
g_artists AS (SELECT id, idmb, id7d, name FROM r_artists WHERE rn = 1 AND id IS NOT NULL),
n_songs AS (
  SELECT nullif(song_id, '') AS songid, nullif(track_id, '') AS trackid, nullif(title, '') AS title,
         danceability, duration, energy, loudness FROM st_songs),
r_songs AS (
  SELECT *, row_number() OVER (PARTITION BY trackid ORDER BY songid NULLS FIRST, title NULLS FIRST,
         danceability NULLS FIRST, duration NULLS FIRST, energy NULLS FIRST, loudness NULLS FIRST) AS rn
  FROM n_songs),
g_songs AS (SELECT songid, trackid, title, danceability, duration, energy, loudness FROM r_songs
            WHERE rn = 1 AND trackid IS NOT NULL),
g_albums AS (SELECT DISTINCT nullif(album_name, '') AS name FROM st_albums WHERE nullif(album_name, '') IS NOT NULL),
g_years AS (SELECT DISTINCT year FROM st_years WHERE year IS NOT NULL),
g_tags AS (SELECT DISTINCT nullif(tag, '') AS tag FROM st_tags WHERE nullif(tag, '') IS NOT NULL),
m_sim_artists AS (
  SELECT *, coalesce(src IN (SELECT id FROM g_artists), false) AS s_ok,
            coalesce(dst IN (SELECT id FROM g_artists), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst FROM st_sim_artists)),
m_performs AS (
  SELECT *, coalesce(src IN (SELECT id FROM g_artists), false) AS s_ok,
            coalesce(dst IN (SELECT trackid FROM g_songs), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst FROM st_performs)),
m_has_album AS (
  SELECT *, coalesce(src IN (SELECT id FROM g_artists), false) AS s_ok,
            coalesce(dst IN (SELECT name FROM g_albums), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst FROM st_has_album)),
m_artist_tag AS (
  SELECT *, coalesce(src IN (SELECT id FROM g_artists), false) AS s_ok,
            coalesce(dst IN (SELECT tag FROM g_tags), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst, frq, weight FROM st_artist_tag)),
m_in_album AS (
  SELECT *, coalesce(src IN (SELECT trackid FROM g_songs), false) AS s_ok,
            coalesce(dst IN (SELECT name FROM g_albums), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst FROM st_in_album)),
m_sim_songs AS (
  SELECT *, coalesce(src IN (SELECT trackid FROM g_songs), false) AS s_ok,
            coalesce(dst IN (SELECT trackid FROM g_songs), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst, weight FROM st_sim_songs)),
m_song_tag AS (
  SELECT *, coalesce(src IN (SELECT trackid FROM g_songs), false) AS s_ok,
            coalesce(dst IN (SELECT tag FROM g_tags), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst, weight FROM st_song_tag)),
m_song_year AS (
  SELECT *, coalesce(src IN (SELECT trackid FROM g_songs), false) AS s_ok,
            coalesce(dst IN (SELECT year FROM g_years), false) AS d_ok
  FROM (SELECT nullif(src, '') AS src, dst FROM st_song_year)),
e_sim_artists AS (SELECT src, dst FROM m_sim_artists WHERE s_ok AND d_ok),
e_performs AS (SELECT src, dst FROM m_performs WHERE s_ok AND d_ok),
e_has_album AS (SELECT src, dst FROM m_has_album WHERE s_ok AND d_ok),
e_artist_tag AS (SELECT src, dst, frq, weight FROM m_artist_tag WHERE s_ok AND d_ok),
e_in_album AS (SELECT src, dst FROM m_in_album WHERE s_ok AND d_ok),
e_sim_songs AS (SELECT src, dst, weight FROM m_sim_songs WHERE s_ok AND d_ok),
e_song_tag AS (SELECT src, dst, weight FROM m_song_tag WHERE s_ok AND d_ok),
e_song_year AS (SELECT src, dst FROM m_song_year WHERE s_ok AND d_ok),
edge_marks AS (
  SELECT 'rel_similar_artists' AS table_name, src, dst, s_ok, d_ok FROM m_sim_artists
  UNION ALL SELECT 'rel_performs', src, dst, s_ok, d_ok FROM m_performs
  UNION ALL SELECT 'rel_artist_has_album', src, dst, s_ok, d_ok FROM m_has_album
  UNION ALL SELECT 'rel_artist_has_tag', src, dst, s_ok, d_ok FROM m_artist_tag
  UNION ALL SELECT 'rel_song_in_album', src, dst, s_ok, d_ok FROM m_in_album
  UNION ALL SELECT 'rel_similar_songs', src, dst, s_ok, d_ok FROM m_sim_songs
  UNION ALL SELECT 'rel_song_has_tag', src, dst, s_ok, d_ok FROM m_song_tag
  UNION ALL SELECT 'rel_song_year', src, CAST(dst AS VARCHAR), s_ok, d_ok FROM m_song_year),
node_marks AS (
  SELECT 'nodes_artists' AS table_name, CASE WHEN id IS NULL THEN 'blank_key' WHEN rn > 1 THEN 'duplicate_key' END AS reason
  FROM r_artists
  UNION ALL SELECT 'nodes_songs', CASE WHEN trackid IS NULL THEN 'blank_key' WHEN rn > 1 THEN 'duplicate_key' END
  FROM r_songs
  UNION ALL SELECT 'nodes_albums', CASE WHEN nullif(album_name, '') IS NULL THEN 'blank_key' END FROM st_albums
  UNION ALL SELECT 'nodes_years', CASE WHEN year IS NULL THEN 'blank_key' END FROM st_years
  UNION ALL SELECT 'nodes_tags', CASE WHEN nullif(tag, '') IS NULL THEN 'blank_key' END FROM st_tags),
all_marks AS (
  SELECT table_name, reason FROM node_marks
  UNION ALL
  SELECT table_name, CASE WHEN NOT s_ok AND NOT d_ok THEN 'missing_both' WHEN NOT s_ok THEN 'missing_source'
                          WHEN NOT d_ok THEN 'missing_target' END FROM edge_marks)"""

MERGE_CTES = """
mg_artists AS (SELECT id, idmb, id7d, lower(name) AS name FROM g_artists),
r_msongs AS (
  SELECT *, row_number() OVER (PARTITION BY songid ORDER BY trackid NULLS FIRST, title NULLS FIRST,
         danceability NULLS FIRST, duration NULLS FIRST, energy NULLS FIRST, loudness NULLS FIRST) AS rn
  FROM n_songs),
mg_songs AS (SELECT songid, trackid, lower(title) AS title, danceability, duration, energy, loudness
             FROM r_msongs WHERE rn = 1 AND songid IS NOT NULL),
mg_albums AS (SELECT DISTINCT lower(nullif(album_name, '')) AS name FROM st_albums WHERE nullif(album_name, '') IS NOT NULL),
mg_years AS (SELECT year FROM g_years),
mg_tags AS (SELECT DISTINCT lower(nullif(tag, '')) AS tag FROM st_tags WHERE nullif(tag, '') IS NOT NULL),
me_sim_artists AS (
  SELECT DISTINCT src, dst FROM (SELECT nullif(src, '') AS src, nullif(dst, '') AS dst FROM st_sim_artists)
  WHERE src IN (SELECT id FROM mg_artists) AND dst IN (SELECT id FROM mg_artists)),
me_performs AS (
  SELECT DISTINCT nullif(artist_id, '') AS src, nullif(song_id, '') AS dst FROM kept
  WHERE nullif(artist_id, '') IN (SELECT id FROM mg_artists) AND nullif(song_id, '') IN (SELECT songid FROM mg_songs)),
me_has_album AS (
  SELECT DISTINCT src, dst FROM (SELECT nullif(src, '') AS src, lower(nullif(dst, '')) AS dst FROM st_has_album)
  WHERE src IN (SELECT id FROM mg_artists) AND dst IN (SELECT name FROM mg_albums)),
me_artist_tag AS (
  SELECT src, dst, min(frq) AS frq FROM (
    SELECT nullif(src, '') AS src, lower(nullif(dst, '')) AS dst, frq FROM st_artist_tag)
  WHERE src IN (SELECT id FROM mg_artists) AND dst IN (SELECT tag FROM mg_tags)
  GROUP BY src, dst),
me_in_album AS (
  SELECT DISTINCT src, dst FROM (SELECT nullif(song_id, '') AS src, lower(nullif(release, '')) AS dst FROM kept)
  WHERE src IN (SELECT songid FROM mg_songs) AND dst IN (SELECT name FROM mg_albums)),
me_sim_songs AS (
  SELECT a.songid AS src, b.songid AS dst,
         CASE WHEN bool_or(e.weight IS NULL) THEN NULL ELSE min(e.weight) END AS weight
  FROM st_sim_songs e JOIN mg_songs a ON a.trackid = nullif(e.src, '') JOIN mg_songs b ON b.trackid = nullif(e.dst, '')
  GROUP BY a.songid, b.songid),
me_song_tag AS (
  SELECT m.songid AS src, lower(e.dst) AS dst,
         CASE WHEN bool_or(e.weight IS NULL) THEN NULL ELSE min(e.weight) END AS weight
  FROM st_song_tag e JOIN mg_songs m ON m.trackid = nullif(e.src, '')
  WHERE lower(e.dst) IN (SELECT tag FROM mg_tags)
  GROUP BY m.songid, lower(e.dst)),
me_song_year AS (
  SELECT DISTINCT nullif(song_id, '') AS src, year AS dst FROM kept
  WHERE year <> 0 AND nullif(song_id, '') IN (SELECT songid FROM mg_songs) AND year IN (SELECT year FROM mg_years))"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


_C = _with(CLEANING_CTES)
_S = _with(CLEANING_CTES, STAGING_CTES)
_B = _with(CLEANING_CTES, STAGING_CTES, BULK_CTES)
_M = _with(CLEANING_CTES, STAGING_CTES, BULK_CTES, MERGE_CTES)

PARSED_MISMATCH_PAIRS = _C + "SELECT song_id, track_id FROM mismatch_pairs"
QUARANTINED_TRACK_FILES = _C + "SELECT path, track_id, file_mtime, reason FROM track_status WHERE reason IS NOT NULL"
KEPT_TRACK_FILES = _C + "SELECT path, track_id, song_id, artist_id, file_mtime FROM kept"
QUARANTINED_DOCUMENTS = _C + "SELECT path, track_id, file_mtime, reason FROM doc_status WHERE reason IS NOT NULL"
EXTRACTION_SANITY_COUNTS = _C + """
SELECT (SELECT count(*) FROM mismatch_pairs) AS mismatch_pairs, (SELECT count(*) FROM kept) AS tracks,
       (SELECT count(*) FROM kept WHERE year <> 0) AS tracks_with_year"""
TAG_VOCABULARY_SIZES = _C + """
, a AS (SELECT DISTINCT unnest(artist_terms) AS tag FROM kept), s AS (SELECT DISTINCT tag FROM doc_tags)
SELECT (SELECT count(tag) FROM a) AS artist_tags, (SELECT count(tag) FROM s) AS song_tags,
       (SELECT count(DISTINCT tag) FROM (SELECT tag FROM a UNION ALL SELECT tag FROM s)) AS all_tags"""

STAGED_ARTISTS = _S + "SELECT * FROM st_artists"
STAGED_SONGS = _S + "SELECT * FROM st_songs"
STAGED_ALBUMS = _S + "SELECT * FROM st_albums"
STAGED_YEARS = _S + "SELECT * FROM st_years"
STAGED_TAGS = _S + "SELECT * FROM st_tags"
STAGED_SIMILAR_ARTISTS = _S + "SELECT * FROM st_sim_artists"
STAGED_PERFORMS = _S + "SELECT * FROM st_performs"
STAGED_HAS_ALBUM = _S + "SELECT * FROM st_has_album"
STAGED_ARTIST_TAGS = _S + "SELECT * FROM st_artist_tag"
STAGED_IN_ALBUM = _S + "SELECT * FROM st_in_album"
STAGED_SIMILAR_SONGS = _S + "SELECT * FROM st_sim_songs"
STAGED_SONG_TAGS = _S + "SELECT * FROM st_song_tag"
STAGED_RELEASE_YEARS = _S + "SELECT * FROM st_song_year"
STAGING_ROW_COUNTS = _S + """
SELECT 'nodes_artists' AS table_name, count(*) AS row_count FROM st_artists
UNION ALL SELECT 'nodes_songs', count(*) FROM st_songs
UNION ALL SELECT 'nodes_albums', count(*) FROM st_albums
UNION ALL SELECT 'nodes_years', count(*) FROM st_years
UNION ALL SELECT 'nodes_tags', count(*) FROM st_tags
UNION ALL SELECT 'rel_similar_artists', count(*) FROM st_sim_artists
UNION ALL SELECT 'rel_performs', count(*) FROM st_performs
UNION ALL SELECT 'rel_artist_has_album', count(*) FROM st_has_album
UNION ALL SELECT 'rel_artist_has_tag', count(*) FROM st_artist_tag
UNION ALL SELECT 'rel_song_in_album', count(*) FROM st_in_album
UNION ALL SELECT 'rel_similar_songs', count(*) FROM st_sim_songs
UNION ALL SELECT 'rel_song_has_tag', count(*) FROM st_song_tag
UNION ALL SELECT 'rel_song_year', count(*) FROM st_song_year"""

BULK_LOAD_COUNTS = _B + """
SELECT table_name, count_if(reason IS NULL) AS loaded, count_if(reason IS NOT NULL) AS rejected
FROM all_marks GROUP BY table_name"""
BULK_REJECT_REPORT = _B + """
SELECT table_name, reason, count(*) AS rejected FROM all_marks WHERE reason IS NOT NULL GROUP BY table_name, reason"""
DANGLING_STAGED_EDGES = _B + """
SELECT table_name, src, dst,
       CASE WHEN NOT s_ok AND NOT d_ok THEN 'both' WHEN NOT s_ok THEN 'source' ELSE 'target' END AS missing
FROM edge_marks WHERE NOT (s_ok AND d_ok)"""
WINNING_ARTIST_ROWS = _B + "SELECT id, idmb, id7d, name FROM g_artists"
ARTIST_NAME_CONFLICTS = _S + """
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, CAST(count(DISTINCT artist_name) AS INT) AS name_count
FROM st_artists WHERE artist_name IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT artist_name) > 1"""
REPEATED_NODE_KEYS = _S + """
SELECT label, node_key, count(*) AS copies FROM (
  SELECT 'ARTIST' AS label, nullif(artist_id, '') AS node_key FROM st_artists
  UNION ALL SELECT 'SONG', nullif(track_id, '') FROM st_songs
  UNION ALL SELECT 'ALBUM', nullif(album_name, '') FROM st_albums
  UNION ALL SELECT 'YEAR', CAST(year AS VARCHAR) FROM st_years
  UNION ALL SELECT 'TAG', nullif(tag, '') FROM st_tags)
WHERE node_key IS NOT NULL GROUP BY label, node_key HAVING count(*) > 1"""

_NODE_COUNTS = """
SELECT 'ARTIST' AS label, count(*) AS node_count FROM g_artists
UNION ALL SELECT 'SONG', count(*) FROM g_songs
UNION ALL SELECT 'ALBUM', count(*) FROM g_albums
UNION ALL SELECT 'YEAR', count(*) FROM g_years
UNION ALL SELECT 'TAG', count(*) FROM g_tags"""
_EDGE_COUNTS = """
SELECT 'ARTIST' AS src_label, 'SIMILAR_TO' AS rel_type, 'ARTIST' AS dst_label, count(*) AS edge_count FROM e_sim_artists
UNION ALL SELECT 'ARTIST', 'PERFORMS', 'SONG', count(*) FROM e_performs
UNION ALL SELECT 'ARTIST', 'HAS_ALBUM', 'ALBUM', count(*) FROM e_has_album
UNION ALL SELECT 'ARTIST', 'HAS_TAG', 'TAG', count(*) FROM e_artist_tag
UNION ALL SELECT 'SONG', 'IN_ALBUM', 'ALBUM', count(*) FROM e_in_album
UNION ALL SELECT 'SONG', 'SIMILAR_TO', 'SONG', count(*) FROM e_sim_songs
UNION ALL SELECT 'SONG', 'HAS_TAG', 'TAG', count(*) FROM e_song_tag
UNION ALL SELECT 'SONG', 'RELEASED_ON', 'YEAR', count(*) FROM e_song_year"""
NODES_PER_LABEL = _B + _NODE_COUNTS
EDGES_PER_KIND = _B + "SELECT * FROM (" + _EDGE_COUNTS + ") WHERE edge_count > 0"
GRAPH_ITEM_COUNTS = _B + """
SELECT label AS src_label, NULL::VARCHAR AS rel_type, NULL::VARCHAR AS dst_label, node_count AS item_count
FROM (""" + _NODE_COUNTS + """)
UNION ALL SELECT src_label, rel_type, dst_label, edge_count FROM (""" + _EDGE_COUNTS + ")"

_ARTIST_SONG_ALBUM = """
SELECT a.id AS artist_id, a.name AS artist_name, s.trackid AS track_id, s.title AS song_title, b.name AS album_name
FROM g_artists a JOIN e_performs p ON p.src = a.id JOIN g_songs s ON s.trackid = p.dst
JOIN e_in_album i ON i.src = s.trackid JOIN g_albums b ON b.name = i.dst"""
ARTIST_SONG_ALBUM_PATHS = _B + _ARTIST_SONG_ALBUM + f" WHERE a.name = {HOT_ARTIST}"
ARTIST_ALBUM_TRIANGLE_PATHS = _B + _ARTIST_SONG_ALBUM + (
    f" JOIN e_has_album h ON h.src = a.id AND h.dst = b.name WHERE a.name = {HOT_ARTIST}")
ARTIST_TRACKS_ON_ALBUM = _B + _ARTIST_SONG_ALBUM + (
    f" WHERE a.name = {HOT_ARTIST} AND b.name = 'Greatest Hits'")
ARTIST_LINKED_ALBUMS = _B + "SELECT DISTINCT album_name FROM (" + _ARTIST_SONG_ALBUM + (
    f" JOIN e_has_album h ON h.src = a.id AND h.dst = b.name WHERE a.name = {HOT_ARTIST})")
SONGS_PER_YEAR = _B + "SELECT dst AS year, count(*) AS count_songs FROM e_song_year GROUP BY dst ORDER BY year"
YEARS_BY_SONG_COUNT = _B + (
    "SELECT dst AS year, count(*) AS count_songs FROM e_song_year GROUP BY dst ORDER BY count_songs DESC, year")
SONGS_PER_ARTIST_NAME = _B + """
SELECT a.name AS artist_name, count(*) AS count_songs FROM g_artists a JOIN e_performs p ON p.src = a.id
GROUP BY a.name ORDER BY count_songs DESC, artist_name NULLS FIRST"""
SONGS_AND_ALBUMS_PER_ARTIST_NAME = _B + """
SELECT artist_name, count(DISTINCT track_id) AS count_songs, count(DISTINCT album_name) AS count_albums
FROM (""" + _ARTIST_SONG_ALBUM + """)
GROUP BY artist_name ORDER BY count_songs DESC, artist_name NULLS FIRST"""
TITLE_MATCHES_IGNORING_CASE = _B + """
SELECT a.id AS artist_id, a.name AS artist_name, s.trackid AS track_id, s.songid AS song_id, s.title
FROM g_artists a JOIN e_performs p ON p.src = a.id JOIN g_songs s ON s.trackid = p.dst
WHERE lower(s.title) = lower('blue winter lights')"""
SIMILAR_SONGS_AND_ARTISTS = _B + """
SELECT a1.id AS artist_id, s.trackid AS track_id, s2.trackid AS similar_track_id, a2.id AS similar_artist_id, r.weight
FROM g_artists a1 JOIN e_performs p1 ON p1.src = a1.id JOIN g_songs s ON s.trackid = p1.dst
JOIN e_sim_songs r ON r.src = s.trackid JOIN g_songs s2 ON s2.trackid = r.dst
JOIN e_performs p2 ON p2.dst = s2.trackid JOIN g_artists a2 ON a2.id = p2.src
WHERE s.title = 'Don''t Stop The Rain' AND NOT (p1.src = p2.src AND p1.dst = p2.dst)"""
ARTISTS_NAMED_IGNORING_CASE = _B + f"""
SELECT id, idmb, id7d, name FROM g_artists WHERE lower(name) = lower(upper({HOT_ARTIST}))"""
LABELLED_EDGES = _B + """
SELECT 'ARTIST' AS src_label, 'SIMILAR_TO' AS rel_type, 'ARTIST' AS dst_label, src, dst FROM e_sim_artists
UNION ALL SELECT 'ARTIST', 'PERFORMS', 'SONG', src, dst FROM e_performs
UNION ALL SELECT 'ARTIST', 'HAS_ALBUM', 'ALBUM', src, dst FROM e_has_album
UNION ALL SELECT 'ARTIST', 'HAS_TAG', 'TAG', src, dst FROM e_artist_tag
UNION ALL SELECT 'SONG', 'IN_ALBUM', 'ALBUM', src, dst FROM e_in_album
UNION ALL SELECT 'SONG', 'SIMILAR_TO', 'SONG', src, dst FROM e_sim_songs
UNION ALL SELECT 'SONG', 'HAS_TAG', 'TAG', src, dst FROM e_song_tag
UNION ALL SELECT 'SONG', 'RELEASED_ON', 'YEAR', src, CAST(dst AS VARCHAR) FROM e_song_year"""
ALL_HAS_TAG_EDGES = _B + """
SELECT 'ARTIST' AS src_label, src, dst AS tag, frq, weight FROM e_artist_tag
UNION ALL SELECT 'SONG', src, dst, NULL::DOUBLE, weight FROM e_song_tag"""
ALL_SIMILAR_TO_EDGES = _B + """
SELECT 'ARTIST' AS label, src, dst, NULL::DOUBLE AS weight FROM e_sim_artists
UNION ALL SELECT 'SONG', src, dst, weight FROM e_sim_songs"""
_DEGREES = """
, nodes AS (
  SELECT 'ARTIST' AS label, id AS node_key FROM g_artists UNION ALL SELECT 'SONG', trackid FROM g_songs
  UNION ALL SELECT 'ALBUM', name FROM g_albums UNION ALL SELECT 'YEAR', CAST(year AS VARCHAR) FROM g_years
  UNION ALL SELECT 'TAG', tag FROM g_tags),
ends AS (
  SELECT 'ARTIST' AS label, src AS k, 1 AS o, 0 AS i FROM e_sim_artists UNION ALL SELECT 'ARTIST', dst, 0, 1 FROM e_sim_artists
  UNION ALL SELECT 'ARTIST', src, 1, 0 FROM e_performs UNION ALL SELECT 'SONG', dst, 0, 1 FROM e_performs
  UNION ALL SELECT 'ARTIST', src, 1, 0 FROM e_has_album UNION ALL SELECT 'ALBUM', dst, 0, 1 FROM e_has_album
  UNION ALL SELECT 'ARTIST', src, 1, 0 FROM e_artist_tag UNION ALL SELECT 'TAG', dst, 0, 1 FROM e_artist_tag
  UNION ALL SELECT 'SONG', src, 1, 0 FROM e_in_album UNION ALL SELECT 'ALBUM', dst, 0, 1 FROM e_in_album
  UNION ALL SELECT 'SONG', src, 1, 0 FROM e_sim_songs UNION ALL SELECT 'SONG', dst, 0, 1 FROM e_sim_songs
  UNION ALL SELECT 'SONG', src, 1, 0 FROM e_song_tag UNION ALL SELECT 'TAG', dst, 0, 1 FROM e_song_tag
  UNION ALL SELECT 'SONG', src, 1, 0 FROM e_song_year UNION ALL SELECT 'YEAR', CAST(dst AS VARCHAR), 0, 1 FROM e_song_year),
degrees AS (
  SELECT n.label, n.node_key, CAST(coalesce(sum(e.o), 0) AS BIGINT) AS out_degree,
         CAST(coalesce(sum(e.i), 0) AS BIGINT) AS in_degree
  FROM nodes n LEFT JOIN ends e ON e.label = n.label AND e.k = n.node_key GROUP BY n.label, n.node_key)
"""
NODE_DEGREES = _B + _DEGREES + "SELECT label, node_key, out_degree, in_degree FROM degrees"
NODES_WITHOUT_EDGES = _B + _DEGREES + "SELECT label, node_key FROM degrees WHERE out_degree = 0 AND in_degree = 0"
SONG_IDS_WITH_SEVERAL_TRACKS = _B + """
SELECT songid AS song_id, list_sort(list(trackid)) AS track_ids, CAST(count(*) AS INT) AS track_count
FROM g_songs WHERE songid IS NOT NULL GROUP BY songid HAVING count(*) > 1"""
TITLES_SHARED_BY_ARTISTS = _B + """
SELECT lower(s.title) AS title_key, list_sort(list(DISTINCT s.title)) AS spellings,
       count(DISTINCT a.id) AS artist_count, count(DISTINCT s.trackid) AS song_count
FROM g_artists a JOIN e_performs p ON p.src = a.id JOIN g_songs s ON s.trackid = p.dst
WHERE s.title IS NOT NULL GROUP BY lower(s.title) HAVING count(DISTINCT a.id) >= 2"""
SONGS_AND_ARTISTS_PER_TAG = _B + """
SELECT t.tag, coalesce(s.c, 0) AS song_count, coalesce(a.c, 0) AS artist_count FROM g_tags t
LEFT JOIN (SELECT dst, count(DISTINCT src) AS c FROM e_song_tag GROUP BY dst) s ON s.dst = t.tag
LEFT JOIN (SELECT dst, count(DISTINCT src) AS c FROM e_artist_tag GROUP BY dst) a ON a.dst = t.tag"""
ARTISTS_AND_SONGS_PER_ALBUM = _B + """
SELECT b.name AS album_name, coalesce(a.c, 0) AS artist_count, coalesce(s.c, 0) AS song_count FROM g_albums b
LEFT JOIN (SELECT dst, count(DISTINCT src) AS c FROM e_has_album GROUP BY dst) a ON a.dst = b.name
LEFT JOIN (SELECT dst, count(DISTINCT src) AS c FROM e_in_album GROUP BY dst) s ON s.dst = b.name"""
SONGS_PER_YEAR_AND_TAG = _B + """
SELECT y.dst AS year, t.dst AS tag, count(DISTINCT y.src) AS song_count
FROM e_song_year y JOIN e_song_tag t ON t.src = y.src GROUP BY y.dst, t.dst"""
MUTUALLY_SIMILAR_ARTISTS = _B + """
SELECT DISTINCT least(a.src, a.dst) AS artist_id_a, greatest(a.src, a.dst) AS artist_id_b
FROM e_sim_artists a JOIN e_sim_artists b ON a.src = b.dst AND a.dst = b.src WHERE a.src <> a.dst"""
_FIRST_SIMILAR_SOURCE = "(SELECT min(src) FROM e_sim_songs)"
SONGS_TWO_SIMILARITY_STEPS_AWAY = _B + f"""
SELECT a.src AS track_id, b.dst AS reached_track_id, count(*) AS paths
FROM e_sim_songs a JOIN e_sim_songs b ON b.src = a.dst
WHERE a.src = {_FIRST_SIMILAR_SOURCE} AND b.dst <> a.src GROUP BY a.src, b.dst"""
_FIRST_TAGGED_SONG = "(SELECT min(src) FROM e_song_tag)"
SONGS_SHARING_FIVE_TAGS = _B + f"""
, t AS (SELECT DISTINCT src, dst FROM e_song_tag)
SELECT a.src AS track_id, b.src AS other_track_id, count(*) AS shared_tags
FROM t a JOIN t b ON a.dst = b.dst AND b.src <> a.src
WHERE a.src = {_FIRST_TAGGED_SONG} GROUP BY a.src, b.src HAVING count(*) >= 5"""

MERGE_PROFILE_ARTISTS = _M + "SELECT id, idmb, id7d, name FROM mg_artists"
MERGE_PROFILE_SONGS = _M + "SELECT songid, trackid, title, danceability, duration, energy, loudness FROM mg_songs"
MERGE_PROFILE_SONG_TAGS = _M + "SELECT src, dst, weight FROM me_song_tag"
MERGE_PROFILE_SIMILAR_SONGS = _M + "SELECT src, dst, weight FROM me_sim_songs"
_MERGE_COUNTS = """
SELECT 'nodes_artists' AS table_name, count(*) AS row_count FROM mg_artists
UNION ALL SELECT 'nodes_songs', count(*) FROM mg_songs
UNION ALL SELECT 'nodes_albums', count(*) FROM mg_albums
UNION ALL SELECT 'nodes_years', count(*) FROM mg_years
UNION ALL SELECT 'nodes_tags', count(*) FROM mg_tags
UNION ALL SELECT 'rel_similar_artists', count(*) FROM me_sim_artists
UNION ALL SELECT 'rel_performs', count(*) FROM me_performs
UNION ALL SELECT 'rel_artist_has_album', count(*) FROM me_has_album
UNION ALL SELECT 'rel_artist_has_tag', count(*) FROM me_artist_tag
UNION ALL SELECT 'rel_song_in_album', count(*) FROM me_in_album
UNION ALL SELECT 'rel_similar_songs', count(*) FROM me_sim_songs
UNION ALL SELECT 'rel_song_has_tag', count(*) FROM me_song_tag
UNION ALL SELECT 'rel_song_year', count(*) FROM me_song_year"""
MERGE_PROFILE_TABLE_COUNTS = _M + _MERGE_COUNTS
PROFILE_COUNTS_SIDE_BY_SIDE = _M + """
, b AS (SELECT table_name, count_if(reason IS NULL) AS bulk_count FROM all_marks GROUP BY table_name),
m AS (""" + _MERGE_COUNTS + """)
SELECT b.table_name, b.bulk_count, m.row_count AS merge_count, b.bulk_count - m.row_count AS difference
FROM b JOIN m ON m.table_name = b.table_name"""
SONG_TAG_ASSIGNMENTS_PER_TAG = _S + "SELECT dst AS tag, count(*) AS edge_count FROM st_song_tag GROUP BY dst"
FILE_VERSIONS_PER_DAY = """
SELECT corpus, CAST(timezone('UTC', file_mtime) AS DATE) AS day, count(DISTINCT path || '|' || CAST(epoch_us(file_mtime) AS VARCHAR)) AS versions
FROM (SELECT 'tracks' AS corpus, path, file_mtime FROM track_records
      UNION ALL SELECT 'annotations', path, file_mtime FROM annotations)
GROUP BY corpus, CAST(timezone('UTC', file_mtime) AS DATE)"""
LATEST_TRACK_FILE_VERSIONS = _C + """
SELECT path, track_id, song_id, artist_id, artist_name, title, year, release, file_mtime FROM latest_tracks"""
LISTED_SOURCE_FILES = """
SELECT DISTINCT 'tracks' AS corpus, path FROM track_records
WHERE starts_with(path, 'data/') AND len(string_split(path, '/')) = 5 AND ends_with(path, '.h5')
  AND length(string_split(path, '/')[5]) > 3
UNION ALL
SELECT DISTINCT 'annotations', path FROM annotations
WHERE starts_with(path, 'tags/') AND len(string_split(path, '/')) = 5 AND ends_with(path, '.json')
  AND length(string_split(path, '/')[5]) > 5"""
SAVED_GRAPH_TABLE_COUNTS = _B + """
SELECT table_name, count(*) AS row_count FROM all_marks WHERE reason IS NULL GROUP BY table_name"""
_HEADERS = """
, headers(table_name, short_name, plain, typed) AS (VALUES
  ('nodes_artists', 'artist', 'artist_id,artist_mbid,artist_7did,artist_name', 'id:ID(artist),idmb,id7d,name'),
  ('nodes_songs', 'song', 'song_id,track_id,song_name,danceability,duration,energy,loudness',
   'songid,trackid:ID(song),title,danceability:FLOAT,duration:FLOAT,energy:FLOAT,loudness:FLOAT'),
  ('nodes_albums', 'album', 'album_name', 'name:ID(album)'),
  ('nodes_years', 'year', 'year', 'year:ID(year)'),
  ('nodes_tags', 'tag', 'tag_name', 'tag:ID(tag)'),
  ('rel_similar_artists', 'sim-a', 'from_artist,to_artist', ':START_ID(artist),:END_ID(artist)'),
  ('rel_performs', 'perf', 'artist_id,song_id', ':START_ID(artist),:END_ID(song)'),
  ('rel_artist_has_album', 'has-album', 'artist_id,album_name', ':START_ID(artist),:END_ID(album)'),
  ('rel_artist_has_tag', 'a-has-tag', 'artist_id,tag_name,tag_frq,tag_w',
   ':START_ID(artist),:END_ID(tag),frq:FLOAT,weight:FLOAT'),
  ('rel_song_in_album', 'in-album', 'song_id,album_name', ':START_ID(song),:END_ID(album)'),
  ('rel_similar_songs', 'sim-s', 'from_track,to_track,sim_measure', ':START_ID(song),:END_ID(song),weight:FLOAT'),
  ('rel_song_has_tag', 's-has-tag', 'track_id,tag_name,tag_w', ':START_ID(song),:END_ID(tag),weight:FLOAT'),
  ('rel_song_year', 'release', 'song_id,year', ':START_ID(song),:END_ID(year)')),
counts AS (""" + STAGING_ROW_COUNTS[len(_S):] + """)
"""
HEADED_CSV_EXPORT_COUNTS = _S + _HEADERS + """
SELECT h.table_name, h.plain AS header, c.row_count FROM headers h JOIN counts c ON c.table_name = h.table_name"""
IMPORT_BUNDLE_COUNTS = _S + _HEADERS + """
SELECT h.short_name, h.typed AS header, c.row_count FROM headers h JOIN counts c ON c.table_name = h.table_name"""
CURRENT_TYPED_DOCUMENTS = _C + r"""
SELECT path, track_id, artist, title,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(timestamp AS TIMESTAMP) END AS crawl_time,
       list_transform(coalesce(similars, []), lambda p: {'track_id': p[1], 'score': CAST(p[2] AS DOUBLE)}) AS similars,
       list_transform(coalesce(tags, []), lambda p: {'tag': p[1], 'weight': CAST(p[2] AS DOUBLE)}) AS tags,
       file_mtime
FROM docs"""


def _over_early_delivery(*blocks: str) -> str:
    """The same CTEs over the files written before 2011-07-01 UTC, names suffixed ``_old``."""
    text = ",\n".join(b.strip("\n") for b in blocks)
    for name in re.findall(r"^(\w+) AS \(", text, re.M):
        text = re.sub(rf"\b{name}\b", f"{name}_old", text)
    return text.replace("FROM track_records", "FROM old_track_records").replace(
        "FROM annotations", "FROM old_annotations")


_EARLY_INPUTS = """
old_track_records AS (SELECT * FROM track_records WHERE file_mtime < TIMESTAMPTZ '2011-07-01 00:00:00+00'),
old_annotations AS (SELECT * FROM annotations WHERE file_mtime < TIMESTAMPTZ '2011-07-01 00:00:00+00')"""


def _diff_row(table: str, new: str, cols: str, multiset: bool) -> str:
    op = "EXCEPT ALL" if multiset else "EXCEPT"
    return (f"SELECT '{table}' AS table_name, "
            f"(SELECT count(*) FROM (SELECT {cols} FROM {new} {op} SELECT {cols} FROM {new}_old)) AS added, "
            f"(SELECT count(*) FROM (SELECT {cols} FROM {new}_old {op} SELECT {cols} FROM {new})) AS removed")


BULK_GRAPH_CHANGES = _with(
    CLEANING_CTES, STAGING_CTES, BULK_CTES, _EARLY_INPUTS,
    _over_early_delivery(CLEANING_CTES, STAGING_CTES, BULK_CTES),
) + "\nUNION ALL ".join([
    _diff_row("nodes_artists", "g_artists", "id", False),
    _diff_row("nodes_songs", "g_songs", "trackid", False),
    _diff_row("nodes_albums", "g_albums", "name", False),
    _diff_row("nodes_years", "g_years", "year", False),
    _diff_row("nodes_tags", "g_tags", "tag", False),
    _diff_row("rel_similar_artists", "e_sim_artists", "src, dst", True),
    _diff_row("rel_performs", "e_performs", "src, dst", True),
    _diff_row("rel_artist_has_album", "e_has_album", "src, dst", True),
    _diff_row("rel_artist_has_tag", "e_artist_tag", "src, dst, frq, weight", True),
    _diff_row("rel_song_in_album", "e_in_album", "src, dst", True),
    _diff_row("rel_similar_songs", "e_sim_songs", "src, dst, weight", True),
    _diff_row("rel_song_has_tag", "e_song_tag", "src, dst, weight", True),
    _diff_row("rel_song_year", "e_song_year", "src, dst", True),
])

# Artists as a network
CREDITED_ARTISTS = _C + r"""
, parts AS (
  SELECT track_id, artist_id, list_filter(list_transform(
    string_split_regex(artist_name, ';|_ | feat\. '), lambda x: trim(x, ' ')), lambda x: x <> '') AS names FROM kept),
known AS (
  SELECT lower(names[1]) AS name, list_sort(list(DISTINCT artist_id)) AS ids
  FROM parts WHERE len(names) = 1 AND artist_id IS NOT NULL GROUP BY 1)
SELECT p.track_id, p.credited_name, coalesce(k.ids, CAST([] AS VARCHAR[])) AS artist_ids
FROM (SELECT DISTINCT track_id, unnest(names) AS credited_name FROM parts) p
LEFT JOIN known k ON k.name = lower(p.credited_name)"""
LINKED_NEIGHBOURS = _B + """
, nb AS (
  SELECT src AS a, dst AS b FROM e_sim_artists WHERE src <> dst
  UNION SELECT dst, src FROM e_sim_artists WHERE src <> dst),
deg AS (SELECT a, count(*) AS n FROM nb GROUP BY a),
tri AS (
  SELECT x.a, count(*) // 2 AS t FROM nb x JOIN nb y ON y.a = x.a AND y.b <> x.b JOIN nb z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a)
SELECT g.id AS artist_id, coalesce(n, 0) AS neighbours, CAST(coalesce(t, 0) AS BIGINT) AS triangles,
  CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM g_artists g LEFT JOIN deg ON deg.a = g.id LEFT JOIN tri ON tri.a = g.id"""

"""Input cleaning: current file versions, quarantine rules and the exclusion list.

Every graph job starts from two cleaned sets:

* kept tracks: per track file the latest version, minus undecodable or
  inconsistent files, minus the song/track pairs the mismatch log names;
* current documents: per annotation file the latest version, minus
  documents whose pairs cannot be read, with typed pairs.

The "latest version" step shuffles the paths, and whole rows only of those that
were read more than once; all other rows stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.functions import is_number_text, pairs_to_structs, parse_crawl_time
from tunegraph.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, cut_lineage

#: Upper bound of mismatch pairs that are broadcast to the exclusion join.
MISMATCH_BROADCAST_ROWS = 5_000_000


def latest_versions(df: DataFrame, key: str = "path", version: str = "file_mtime") -> DataFrame:
    """Keep, per ``key``, one row with the greatest ``version``.

    Rows equal in key and version are copies of one read, so which copy
    survives does not matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())

    def newest(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")

    repeated = cut_lineage(df.groupBy(F.col(key).alias("_repeated")).agg(F.count("*").alias("_n")).where("_n > 1").select("_repeated"))
    if repeated.count() > DEFAULT_BROADCAST_ROWS:
        return newest(df)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    once = df.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(newest(df.join(F.broadcast(repeated), same, "left_semi")))


# ---------------------------------------------------------------------------
# Mismatch log
# ---------------------------------------------------------------------------


def parse_mismatch_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed log lines to ``(song_id, track_id)`` pairs, repeats kept.

    A line is well formed when it starts with ``ERROR: <``, its characters 9
    to 45 hold an 18-character ``SO`` id and an 18-character ``TR`` id
    separated by blanks, and character 46 is ``>``.  Anything after that
    (artist names and titles) is ignored; other lines give no row.
    """
    text = F.col(line)
    parts = F.split(F.trim(F.substring(text, 9, 37)), " +")
    song, track = F.get(parts, 0), F.get(parts, 1)
    well_formed = (
        text.startswith("ERROR: <")
        & (F.size(parts) == 2)
        & (F.length(song) == 18)
        & song.startswith("SO")
        & (F.length(track) == 18)
        & track.startswith("TR")
        & (F.substring(text, 46, 1) == ">")
    )
    return log.select(song.alias("song_id"), track.alias("track_id"), well_formed.alias("_ok")).where(
        "_ok"
    ).drop("_ok")


# ---------------------------------------------------------------------------
# Track files
# ---------------------------------------------------------------------------


def _length0(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))


def track_problem() -> Column:
    """Why a track file cannot become graph rows, or NULL when it can."""
    lengths_differ = (_length0("artist_terms") != _length0("artist_terms_freq")) | (
        _length0("artist_terms") != _length0("artist_terms_weight")
    )
    return (
        F.when(F.col("track_id").isNull(), F.lit("undecodable"))
        .when(lengths_differ, F.lit("array_length"))
    )


def quarantine_tracks(track_records: DataFrame) -> DataFrame:
    """Current track files that are bad, with the reason."""
    return (
        latest_versions(track_records)
        .withColumn("reason", track_problem())
        .where(F.col("reason").isNotNull())
        .select("path", "track_id", "file_mtime", "reason")
    )


def exclude_pairs(tracks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Anti-join on both ids: a pair matching one id only excludes nothing."""
    pairs = broadcast_if_small(
        pairs.select("song_id", "track_id").dropDuplicates(), MISMATCH_BROADCAST_ROWS
    )
    return tracks.join(pairs, ["song_id", "track_id"], "left_anti")


def kept_tracks(track_records: DataFrame, mismatch_log: DataFrame) -> DataFrame:
    """Current, decodable, consistent track files not on the mismatch list.

    All track_records columns are kept; one row per path.
    """
    current = latest_versions(track_records).where(track_problem().isNull())
    kept = exclude_pairs(current, parse_mismatch_lines(mismatch_log))
    return kept.select(*track_records.columns)


# ---------------------------------------------------------------------------
# Annotation documents
# ---------------------------------------------------------------------------


def document_problem() -> Column:
    """Why an annotation document cannot be read, or NULL when it can.

    Reasons apply in order: no track id; a pair that is null or not of two
    elements; a score or weight that is not a number text.  A null tag name
    is allowed.
    """
    sims = F.coalesce(F.col("similars"), F.array())
    tags = F.coalesce(F.col("tags"), F.array())

    def bad_pair(p):
        return p.isNull() | (F.size(p) != 2)

    def bad_number(p):
        return ~is_number_text(F.get(p, 1))

    return (
        F.when(F.col("track_id").isNull() | (F.col("track_id") == ""), F.lit("no_track"))
        .when(F.exists(sims, bad_pair) | F.exists(tags, bad_pair), F.lit("bad_pair"))
        .when(F.exists(sims, bad_number) | F.exists(tags, bad_number), F.lit("bad_number"))
    )


def quarantine_documents(annotation_rows: DataFrame) -> DataFrame:
    """Current annotation documents that are bad, with the first reason."""
    return (
        latest_versions(annotation_rows)
        .withColumn("reason", document_problem())
        .where(F.col("reason").isNotNull())
        .select("path", "track_id", "file_mtime", "reason")
    )


def typed_documents(annotation_rows: DataFrame) -> DataFrame:
    """Readable documents with typed pairs and crawl time."""
    return annotation_rows.select(
        "path",
        "track_id",
        "artist",
        "title",
        parse_crawl_time("timestamp").alias("crawl_time"),
        pairs_to_structs("similars", "track_id", "score").alias("similars"),
        pairs_to_structs("tags", "tag", "weight").alias("tags"),
        "file_mtime",
    )


def current_documents(annotation_rows: DataFrame) -> DataFrame:
    """Latest readable version of each document, typed."""
    return typed_documents(latest_versions(annotation_rows).where(document_problem().isNull()))

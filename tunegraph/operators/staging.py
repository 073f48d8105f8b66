"""Node and edge extraction: the thirteen staging tables of the music graph.

Inputs are kept tracks (all track_records columns) and current documents
(typed pairs).  Tables with set semantics use ``distinct``, which Spark runs
as a partial aggregate before the shuffle, so a hot artist's thousands of
identical rows collapse map-side.  Bag tables (similar songs, song tags,
release years) are narrow projections with no shuffle at all.

``song_key`` chooses the song end of PERFORMS, IN_ALBUM and RELEASED_ON:
``track_id`` for the bulk profile, ``song_id`` for the merge profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions import array_total, divide_or_null, known_year, non_blank
from tunegraph.operators.graph import LazyTables
from tunegraph.schema import STAGING_ORDER


def artist_nodes(tracks: DataFrame) -> DataFrame:
    """Every distinct artist description; an id may repeat with other names."""
    return tracks.select("artist_id", "artist_mbid", "artist_7did", "artist_name").distinct()


def song_nodes(tracks: DataFrame) -> DataFrame:
    """One row per distinct song description (one per kept track file)."""
    return tracks.select(
        "song_id", "track_id", "title", "danceability", "duration", "energy", "loudness"
    ).distinct()


def album_nodes(tracks: DataFrame) -> DataFrame:
    """Distinct album titles, exact text, pooled across artists."""
    return tracks.select(F.col("release").alias("album_name")).distinct()


def year_nodes(tracks: DataFrame) -> DataFrame:
    """Distinct known years (``> 0``)."""
    return tracks.where(known_year("year", positive=True)).select("year").distinct()


def artist_terms(tracks: DataFrame) -> DataFrame:
    """All artist-term elements of the given tracks, one row each (column ``tag``)."""
    return tracks.select(F.explode("artist_terms").alias("tag"))


def document_tags(documents: DataFrame) -> DataFrame:
    """All tag names of the given documents, one row per pair (column ``tag``)."""
    return documents.select(F.explode("tags").alias("p")).select(F.col("p.tag").alias("tag"))


def tag_nodes(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """One vocabulary from artist terms and song tags; exact text, null kept."""
    return artist_terms(tracks).unionByName(document_tags(documents)).distinct()


def similar_artist_edges(tracks: DataFrame) -> DataFrame:
    """Distinct directed (artist, listed similar artist) pairs."""
    return tracks.select(
        F.col("artist_id").alias("src"), F.explode("similar_artists").alias("dst")
    ).distinct()


def performs_edges(tracks: DataFrame, song_key: str = "track_id") -> DataFrame:
    return tracks.select(F.col("artist_id").alias("src"), F.col(song_key).alias("dst")).distinct()


def has_album_edges(tracks: DataFrame) -> DataFrame:
    return tracks.select(F.col("artist_id").alias("src"), F.col("release").alias("dst")).distinct()


def artist_tag_edges(tracks: DataFrame) -> DataFrame:
    """Artist terms with frequency and weight normalised within each track file.

    Totals are computed once per record, before the explode; a zero total
    gives NULL.  Then distinct over (src, dst, frq, weight), so differing
    vectors of one artist give parallel rows.
    """
    zipped = tracks.select(
        "artist_id",
        array_total("artist_terms_freq").alias("_ftot"),
        array_total("artist_terms_weight").alias("_wtot"),
        F.explode(F.arrays_zip("artist_terms", "artist_terms_freq", "artist_terms_weight")).alias("t"),
    )
    return zipped.select(
        F.col("artist_id").alias("src"),
        F.col("t.artist_terms").alias("dst"),
        divide_or_null(F.col("t.artist_terms_freq"), F.col("_ftot")).alias("frq"),
        divide_or_null(F.col("t.artist_terms_weight"), F.col("_wtot")).alias("weight"),
    ).distinct()


def in_album_edges(tracks: DataFrame, song_key: str = "track_id") -> DataFrame:
    return tracks.select(F.col(song_key).alias("src"), F.col("release").alias("dst")).distinct()


def similar_song_edges(documents: DataFrame) -> DataFrame:
    """One row per listed similar track: bag semantics, self-loops and unknown ids kept."""
    return documents.select("track_id", F.explode("similars").alias("s")).select(
        F.col("track_id").alias("src"),
        F.col("s.track_id").alias("dst"),
        F.col("s.score").alias("weight"),
    )


def song_tag_edges(documents: DataFrame) -> DataFrame:
    """Non-blank tags with weight divided by the document's total weight.

    The total includes pairs whose tag is null or empty; those pairs are then
    dropped, so kept weights may sum to less than 1.  A zero total gives NULL.
    """
    exploded = documents.select(
        "track_id",
        F.aggregate("tags", F.lit(0.0).cast("double"), lambda acc, p: acc + p["weight"]).alias("_tot"),
        F.explode("tags").alias("p"),
    )
    return exploded.where(non_blank(F.col("p.tag"))).select(
        F.col("track_id").alias("src"),
        F.col("p.tag").alias("dst"),
        divide_or_null(F.col("p.weight"), F.col("_tot")).alias("weight"),
    )


def released_on_edges(tracks: DataFrame, song_key: str = "track_id") -> DataFrame:
    """(song, year) for every track with a non-zero year; no de-duplication."""
    return tracks.where(known_year("year", positive=False)).select(
        F.col(song_key).alias("src"), F.col("year").alias("dst")
    )


def staging_tables(tracks, documents, song_key: str = "track_id") -> LazyTables:
    """All thirteen staging tables, in staging order, from one kept-track set.

    ``tracks`` and ``documents`` are DataFrames or functions returning them.
    Each table is built on first access, so a job reading one table plans
    only that one (and never prepares an input it does not read).
    """
    inputs = LazyTables({
        "tracks": tracks if callable(tracks) else (lambda: tracks),
        "documents": documents if callable(documents) else (lambda: documents),
    })
    factories = {
        "nodes_artists": lambda: artist_nodes(inputs["tracks"]),
        "nodes_songs": lambda: song_nodes(inputs["tracks"]),
        "nodes_albums": lambda: album_nodes(inputs["tracks"]),
        "nodes_years": lambda: year_nodes(inputs["tracks"]),
        "nodes_tags": lambda: tag_nodes(inputs["tracks"], inputs["documents"]),
        "rel_similar_artists": lambda: similar_artist_edges(inputs["tracks"]),
        "rel_performs": lambda: performs_edges(inputs["tracks"], song_key),
        "rel_artist_has_album": lambda: has_album_edges(inputs["tracks"]),
        "rel_artist_has_tag": lambda: artist_tag_edges(inputs["tracks"]),
        "rel_song_in_album": lambda: in_album_edges(inputs["tracks"], song_key),
        "rel_similar_songs": lambda: similar_song_edges(inputs["documents"]),
        "rel_song_has_tag": lambda: song_tag_edges(inputs["documents"]),
        "rel_song_year": lambda: released_on_edges(inputs["tracks"], song_key),
    }
    return LazyTables({name: factories[name] for name in STAGING_ORDER})


def tag_vocabulary_counts(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct non-null tags from artist terms, from song tags, and from both.

    One pass: the two sources are unioned with a flag, grouped by tag (a
    partial aggregate before the shuffle), then counted.
    """
    flagged = (
        artist_terms(tracks).withColumn("_a", F.lit(True)).withColumn("_s", F.lit(False))
        .unionByName(document_tags(documents).withColumn("_a", F.lit(False)).withColumn("_s", F.lit(True)))
        .where(F.col("tag").isNotNull())
    )
    per_tag = flagged.groupBy("tag").agg(F.max("_a").alias("a"), F.max("_s").alias("s"))
    return per_tag.agg(
        F.count_if("a").alias("artist_tags"),
        F.count_if("s").alias("song_tags"),
        F.count("*").alias("all_tags"),
    )

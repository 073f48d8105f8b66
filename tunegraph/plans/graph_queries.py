"""Queries over the bulk graph, each a job of (spark, data_dir, parameters).

The graph is built lazily from the raw inputs; ``graph_dir`` may instead name
a graph saved by ``save_graph``, so repeated queries read Parquet tables
rather than re-running the extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.operators import queries as q
from tunegraph.operators.graph import PropertyGraph, edge_triplets as triplets
from tunegraph.plans.common import (
    DEFAULT_ALBUM,
    DEFAULT_ARTIST_ID,
    DEFAULT_SIMILAR_TITLE,
    DEFAULT_TITLE_SEARCH,
    bulk,
    inputs,
    staging,
)
from tunegraph.plans.loading import run_bulk_import
from tunegraph.plans.merging import run_merge
from tunegraph.session import new_work_path
from tunegraph.sources.graph import load_graph


def open_graph(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None, whole: bool = False, edges_once: bool = False
) -> PropertyGraph:
    """The graph saved at ``graph_dir``, of either profile, or else the bulk graph of ``data_dir``.

    ``whole`` tells that most of its tables will be read, ``edges_once`` that no edge table is read twice.
    """
    if graph_dir:
        return load_graph(spark, graph_dir)
    return bulk(inputs(spark, data_dir), whole, edges_once).graph


def _artist(g: PropertyGraph, artist_name):
    return q.artist_name_of(g, DEFAULT_ARTIST_ID) if artist_name is None else artist_name


def artist_album_triangles(
    spark: SparkSession, data_dir: str, artist_name: str | None = None, graph_dir: str | None = None
) -> DataFrame:
    """Songs an artist performs on albums the same artist has."""
    g = open_graph(spark, data_dir, graph_dir)
    return q.artist_album_triangles(g, _artist(g, artist_name))


def artist_songs_albums(
    spark: SparkSession, data_dir: str, artist_name: str | None = None, graph_dir: str | None = None
) -> DataFrame:
    """Every artist -> song -> album path for an artist name."""
    g = open_graph(spark, data_dir, graph_dir)
    return q.artist_songs_albums(g, _artist(g, artist_name))


def artist_album_tracks(
    spark: SparkSession, data_dir: str, artist_name: str | None = None, album_name: str = DEFAULT_ALBUM, graph_dir: str | None = None
) -> DataFrame:
    """An artist's songs on one album title."""
    g = open_graph(spark, data_dir, graph_dir)
    return q.artist_album_tracks(g, _artist(g, artist_name), album_name)


def artist_albums(
    spark: SparkSession, data_dir: str, artist_name: str | None = None, graph_dir: str | None = None
) -> DataFrame:
    """Distinct albums that hold an artist's songs and are linked to the artist."""
    g = open_graph(spark, data_dir, graph_dir)
    return q.artist_albums(g, _artist(g, artist_name))


def songs_per_year(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Songs released per known year, by year."""
    return q.songs_per_year(open_graph(spark, data_dir, graph_dir))


def busiest_years(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Songs per year, busiest year first."""
    return q.busiest_years(open_graph(spark, data_dir, graph_dir))


def songs_per_artist(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Songs per artist name, most prolific first."""
    return q.songs_per_artist(open_graph(spark, data_dir, graph_dir))


def songs_albums_per_artist(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Distinct songs and albums per artist name over artist -> song -> album paths."""
    return q.songs_albums_per_artist(open_graph(spark, data_dir, graph_dir))


def songs_by_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE_SEARCH, graph_dir: str | None = None
) -> DataFrame:
    """Artist/song pairs whose title matches ignoring case."""
    return q.songs_by_title(open_graph(spark, data_dir, graph_dir), title)


def similar_songs_with_artists(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_SIMILAR_TITLE, graph_dir: str | None = None
) -> DataFrame:
    """Similar songs of a title, with the artists of both songs."""
    return q.similar_songs_with_artists(open_graph(spark, data_dir, graph_dir), title)


def node_summary(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Loaded nodes per label."""
    return q.node_summary(open_graph(spark, data_dir, graph_dir, whole=True))


def edge_summary(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Loaded edges per (source label, type, target label)."""
    return q.edge_summary(open_graph(spark, data_dir, graph_dir, whole=True))


def find_artists_by_name(
    spark: SparkSession, data_dir: str, name: str | None = None, ignore_case: bool = True, graph_dir: str | None = None
) -> DataFrame:
    """ARTIST nodes by name, exactly or ignoring case."""
    g = open_graph(spark, data_dir, graph_dir)
    value = F.upper(q.artist_name_of(g, DEFAULT_ARTIST_ID)) if name is None else name
    return q.find_artists_by_name(g, value, ignore_case)


def edge_triplets(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Every loaded edge with its end labels and type."""
    return triplets(open_graph(spark, data_dir, graph_dir, whole=True, edges_once=True))


def has_tag_edges_all(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Artist and song HAS_TAG edges together."""
    return q.has_tag_edges_all(open_graph(spark, data_dir, graph_dir))


def similar_to_edges_all(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Artist and song SIMILAR_TO edges together."""
    return q.similar_to_edges_all(open_graph(spark, data_dir, graph_dir))


def node_degrees(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """In- and out-degree of every loaded node."""
    return q.node_degrees(open_graph(spark, data_dir, graph_dir, whole=True, edges_once=True))


def orphan_nodes(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Loaded nodes without edges."""
    return q.orphan_nodes(open_graph(spark, data_dir, graph_dir, whole=True, edges_once=True))


def duplicate_song_tracks(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Song ids carried by several SONG nodes."""
    return q.duplicate_song_tracks(open_graph(spark, data_dir, graph_dir))


def title_variants(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Case-insensitive titles performed by several artists."""
    return q.title_variants(open_graph(spark, data_dir, graph_dir))


def tag_song_counts(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Songs and artists per tag."""
    return q.tag_song_counts(open_graph(spark, data_dir, graph_dir))


def album_artist_counts(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Artists and songs per album title."""
    return q.album_artist_counts(open_graph(spark, data_dir, graph_dir))


def year_tag_counts(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Songs per (release year, tag)."""
    return q.year_tag_counts(open_graph(spark, data_dir, graph_dir))


def reciprocal_similar_artists(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Artist pairs listing each other as similar."""
    return q.reciprocal_similar_artists(open_graph(spark, data_dir, graph_dir))


def similar_songs_two_hops(
    spark: SparkSession, data_dir: str, track_id: str | None = None, graph_dir: str | None = None
) -> DataFrame:
    """Songs two similarity steps from a song (default: the smallest source track id)."""
    g = open_graph(spark, data_dir, graph_dir)
    start = q.smallest_source_with(g, "rel_similar_songs") if track_id is None else track_id
    return q.similar_songs_two_hops(g, start)


def songs_sharing_tags(
    spark: SparkSession, data_dir: str, track_id: str | None = None, min_shared: int = 5, graph_dir: str | None = None
) -> DataFrame:
    """Songs sharing at least ``min_shared`` tags with one song (default: smallest tagged track id)."""
    g = open_graph(spark, data_dir, graph_dir)
    start = q.smallest_source_with(g, "rel_song_has_tag") if track_id is None else track_id
    return q.songs_sharing_tags(g, start, min_shared)


def answer_all(g: PropertyGraph) -> DataFrame:
    """Twelve path and aggregate queries with their default parameters, as rows of one table.

    ``row_values`` has a row's columns as text, in order; ``weight`` stands
    beside them.
    """
    artist = q.artist_name_of(g, DEFAULT_ARTIST_ID)
    answers = {
        "artist_album_triangles": q.artist_album_triangles(g, artist),
        "artist_songs_albums": q.artist_songs_albums(g, artist),
        "artist_album_tracks": q.artist_album_tracks(g, artist, DEFAULT_ALBUM),
        "artist_albums": q.artist_albums(g, artist),
        "songs_per_year": q.songs_per_year(g),
        "busiest_years": q.busiest_years(g),
        "songs_per_artist": q.songs_per_artist(g),
        "songs_albums_per_artist": q.songs_albums_per_artist(g),
        "songs_by_title": q.songs_by_title(g, DEFAULT_TITLE_SEARCH),
        "similar_songs_with_artists": q.similar_songs_with_artists(g, DEFAULT_SIMILAR_TITLE),
        "node_summary": q.node_summary(g),
        "edge_summary": q.edge_summary(g),
    }
    return union_all([
        df.select(
            F.lit(name).alias("query"),
            F.array(*(F.col(c).cast("string") for c in df.columns if c != "weight")).alias("row_values"),
            (F.col("weight") if "weight" in df.columns else F.lit(None)).cast("double").alias("weight"),
        )
        for name, df in answers.items()
    ])


def graph_query_from_saved_snapshot(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Answers from a saved graph alone; without ``graph_dir`` the bulk graph is saved first."""
    if graph_dir is None:
        graph_dir = new_work_path(spark, "graph")
        run_bulk_import(spark, staging(inputs(spark, data_dir), materialize=True), graph_dir, tolerance=None)
    return answer_all(load_graph(spark, graph_dir))


def merge_graph_queries(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """The same answers from a merge-profile graph: songs by song id, names in lower case."""
    if graph_dir is None:
        graph_dir = new_work_path(spark, "merge")
        run_merge(spark, inputs(spark, data_dir), None, graph_dir)
    return answer_all(load_graph(spark, graph_dir))

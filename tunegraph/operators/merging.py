"""The incremental merge profile: insert-only loading into an existing graph.

Differences from the bulk profile: songs are keyed by song id (the winning
track id becomes property ``trackid``); album and tag keys, artist names and
song titles are lower-cased; similar-song and song-tag edges attach through
``trackid`` (edges of a song's other tracks vanish); every edge table keeps
at most one edge per (src, dst), carrying the smallest property tuple; edges
without both ends vanish silently.  Merging never updates what exists, so
merging the same batch twice changes nothing.

All steps are set operations: winners by window rank, attachment by equi-
join, collapsing by ``min(struct(...))``, insertion by ``left_anti`` joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.functions import fold_case
from tunegraph.operators.graph import LazyTables, PropertyGraph
from tunegraph.operators.loading import dedupe_nodes, nulls_for_empty_strings
from tunegraph.schema import EDGE_TABLES, NODE_TABLES

#: Node key per label under the merge profile (songs are keyed by song id).
MERGE_KEYS = {"ARTIST": "id", "SONG": "songid", "ALBUM": "name", "YEAR": "year", "TAG": "tag"}


def merge_artist_nodes(staged_artists: DataFrame) -> DataFrame:
    """One ARTIST per id (winner before lower-casing), name lower-cased."""
    kept, _ = dedupe_nodes(nulls_for_empty_strings(staged_artists), "artist_id")
    return kept.select(
        F.col("artist_id").alias("id"),
        F.col("artist_mbid").alias("idmb"),
        F.col("artist_7did").alias("id7d"),
        fold_case("artist_name").alias("name"),
    )


def merge_song_nodes(staged_songs: DataFrame) -> DataFrame:
    """One SONG per song id: the smallest (track_id, title, ...) wins; title lower-cased."""
    kept, _ = dedupe_nodes(nulls_for_empty_strings(staged_songs), "song_id")
    return kept.select(
        F.col("song_id").alias("songid"),
        F.col("track_id").alias("trackid"),
        fold_case("title").alias("title"),
        "danceability", "duration", "energy", "loudness",
    )


def _folded_keys(staged: DataFrame, column: str, alias: str) -> DataFrame:
    c = fold_case(F.nullif(F.col(column), F.lit("")))
    return staged.select(c.alias(alias)).where(F.col(alias).isNotNull()).distinct()


def merge_nodes_of(staging, keep=None) -> LazyTables:
    """The five node sets of one batch under the merge profile, by label (built lazily).

    ``keep(name, df)``, when given, is applied once to each table as it is built.
    """
    keep = keep or (lambda name, df: df)
    return LazyTables({
        "ARTIST": lambda: keep("nodes_artists", merge_artist_nodes(staging["nodes_artists"])),
        "SONG": lambda: keep("nodes_songs", merge_song_nodes(staging["nodes_songs"])),
        "ALBUM": lambda: keep("nodes_albums", _folded_keys(staging["nodes_albums"], "album_name", "name")),
        "YEAR": lambda: keep("nodes_years",
                             staging["nodes_years"].where(F.col("year").isNotNull()).select("year").distinct()),
        "TAG": lambda: keep("nodes_tags", _folded_keys(staging["nodes_tags"], "tag", "tag")),
    })


def collapse_edges(edges: DataFrame, properties: list[str], *along: str) -> DataFrame:
    """At most one edge per (src, dst): the smallest property tuple, NULL lowest.

    ``along`` names columns that every (src, dst) settles and by which the edges
    were joined last; they are then collapsed where they are, without a shuffle.
    """
    if not properties:
        return edges.select("src", "dst").distinct()
    return (
        edges.groupBy("src", "dst", *along)
        .agg(F.min(F.struct(*properties)).alias("_p"))
        .select("src", "dst", *[F.col(f"_p.{p}").alias(p) for p in properties])
    )


def attach_by_track(edges: DataFrame, songs: DataFrame, end: str) -> DataFrame:
    """Replace a track-id end by the song id of the song whose ``trackid`` equals it; ``<end>_track`` keeps the track."""
    track = f"{end}_track"
    lookup = songs.select(F.col("trackid").alias(track), F.col("songid").alias("_s"))
    return edges.join(lookup, F.col(end) == F.col(track)).withColumn(end, F.col("_s")).drop("_s")


def merge_edge_table(staging, nodes, t) -> DataFrame:
    """One edge table of a batch: attached, lower-cased, with both ends, collapsed."""
    e = nulls_for_empty_strings(staging[t.name].select(*t.columns))
    properties = [c for c, _ in t.properties]
    if t.dst_label in ("ALBUM", "TAG"):
        e = e.withColumn("dst", fold_case("dst"))
    attached = {"rel_similar_songs": ["src", "dst"], "rel_song_has_tag": ["src"]}.get(t.name, [])
    for end in attached:
        e = attach_by_track(e, nodes["SONG"], end)
    if attached:
        e = collapse_edges(e, properties, f"{attached[-1]}_track")
    for end, label in (("src", t.src_label), ("dst", t.dst_label)):
        if end not in attached:
            e = e.join(nodes[label].select(F.col(MERGE_KEYS[label]).alias(end)), end, "left_semi")
    return e.select(*t.columns) if attached else collapse_edges(e, properties)


def merge_edges_of(staging, nodes, keep=None) -> LazyTables:
    """The eight edge sets of one batch, built lazily.

    ``staging`` must be extracted with ``song_id`` as the song end of
    PERFORMS, IN_ALBUM and RELEASED_ON.
    """
    keep = keep or (lambda name, df: df)
    return LazyTables({t.name: (lambda t=t: keep(t.name, merge_edge_table(staging, nodes, t))) for t in EDGE_TABLES})


def merge_batch(staging, keep=None) -> PropertyGraph:
    """One batch as a merge-profile graph (the result of loading it into an empty graph)."""
    nodes = merge_nodes_of(staging, keep)
    return merge_profile(nodes, merge_edges_of(staging, nodes, keep))


def merge_profile(nodes, edges) -> PropertyGraph:
    return PropertyGraph(nodes, edges, keys=MERGE_KEYS, lower_case=True)


def merge_into(existing: PropertyGraph | None, incoming: PropertyGraph) -> PropertyGraph:
    """Insert what is new in ``incoming``; never update existing nodes or edges.

    Nodes are merged before edges; an incoming edge whose (src, dst) already
    exists in its table keeps the stored properties.
    """
    if existing is None:
        return incoming
    return merge_profile(
        {t.label: insert_new(existing.node(t.label), incoming.node(t.label), [MERGE_KEYS[t.label]]) for t in NODE_TABLES},
        {t.name: insert_new(existing.edge(t.name), incoming.edge(t.name), ["src", "dst"]) for t in EDGE_TABLES},
    )


def insert_new(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """The stored rows, and those incoming ones whose key isn't stored."""
    return stored.unionByName(incoming.join(stored.select(*key), key, "left_anti"))


def add_new_files(stored: PropertyGraph, staging, keep=None) -> PropertyGraph:
    """Add a delivery of new files; its edges look for their ends among stored and new nodes.

    Unlike ``merge_into``, which takes a delivery that repeats all earlier
    files, this links a new song to a stored one.  A song's tracks are found
    by the ``trackid`` that the graph holds.  ``keep(name, df)``, when given,
    is applied once to each merged node table.
    """
    keep = keep or (lambda name, df: df)
    incoming = merge_nodes_of(staging)
    nodes = LazyTables({
        t.label: lambda t=t: keep(t.name, insert_new(stored.node(t.label), incoming[t.label], [MERGE_KEYS[t.label]]))
        for t in NODE_TABLES
    })
    edges = merge_edges_of(staging, nodes)
    return merge_profile(nodes, LazyTables({
        t.name: lambda t=t: insert_new(stored.edge(t.name), edges[t.name], ["src", "dst"]) for t in EDGE_TABLES
    }))


def table_counts(g: PropertyGraph) -> DataFrame:
    """Row count per table of a graph, under staging names."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in g.tables().items()
    ]
    return union_all(parts)


def snapshot_diff(old: PropertyGraph, new: PropertyGraph) -> DataFrame:
    """Per table, items added and removed from ``old`` to ``new``.

    Nodes compare by key; edges as multisets of whole rows.  Each table is
    one grouped aggregation over the union of both sides (NULL and NaN
    compare equal in grouping), so there is no join and no pair blow-up.
    """
    parts = []
    for t in NODE_TABLES:
        key = t.graph_key
        both = old.node(t.label).select(key).distinct().withColumn("_o", F.lit(1)).withColumn("_n", F.lit(0)).unionByName(
            new.node(t.label).select(key).distinct().withColumn("_o", F.lit(0)).withColumn("_n", F.lit(1)))
        per = both.groupBy(key).agg(F.sum("_o").alias("o"), F.sum("_n").alias("n"))
        parts.append(per.agg(
            F.count_if((F.col("n") > 0) & (F.col("o") == 0)).alias("added"),
            F.count_if((F.col("o") > 0) & (F.col("n") == 0)).alias("removed"),
        ).select(F.lit(t.name).alias("table_name"), "added", "removed"))
    for t in EDGE_TABLES:
        cols = t.columns
        both = old.edge(t.name).select(*cols).withColumn("_o", F.lit(1)).withColumn("_n", F.lit(0)).unionByName(
            new.edge(t.name).select(*cols).withColumn("_o", F.lit(0)).withColumn("_n", F.lit(1)))
        per = both.groupBy(*cols).agg(F.sum("_o").alias("o"), F.sum("_n").alias("n"))
        parts.append(per.agg(
            F.coalesce(F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))), F.lit(0)).alias("added"),
            F.coalesce(F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))), F.lit(0)).alias("removed"),
        ).select(F.lit(t.name).alias("table_name"), "added", "removed"))
    return union_all(parts).select("table_name", F.col("added").cast("bigint"), F.col("removed").cast("bigint"))

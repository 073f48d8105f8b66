"""Graph queries over a loaded ``PropertyGraph``.

Path queries are fixed-length joins built by ``match_path``; parameters are
Columns, so a default such as "the loaded name of artist id X" is a scalar
subquery evaluated inside the plan rather than a value fetched to the driver.

Aggregations pre-aggregate edges before joining them to nodes (e.g. songs
per artist counts PERFORMS edges per artist id first), so the join input is
one row per node instead of one per edge and a hot artist never makes one
task carry all its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.operators.graph import Hop, PropertyGraph, edges_of_type, key_as_text, match_path
from tunegraph.schema import EDGE_TABLES, NODE_TABLES



def artist_name_of(g: PropertyGraph, artist_id: str) -> Column:
    """The loaded name of one artist id, as a scalar subquery (NULL when absent)."""
    return g.node("ARTIST").where(F.col("id") == F.lit(artist_id)).select("name").scalar()


def _path_rows(g: PropertyGraph, rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("a_id").alias("artist_id"),
        F.col("a_name").alias("artist_name"),
        F.col(f"s_{g.keys['SONG']}").alias("track_id"),
        F.col("s_title").alias("song_title"),
        F.col("b_name").alias("album_name"),
    )


def artist_album_triangles(g: PropertyGraph, artist_name) -> DataFrame:
    """Artist -PERFORMS-> song -IN_ALBUM-> album where the artist also HAS_ALBUM it."""
    rows = match_path(
        g, "a", "ARTIST",
        [Hop("rel_performs", "s"), Hop("rel_song_in_album", "b"),
         Hop("rel_artist_has_album", "a", direction="in")],
        where=F.col("a_name") == g.text(artist_name),
        properties={"a", "s"},
    )
    return _path_rows(g, rows)


def artist_songs_albums(g: PropertyGraph, artist_name) -> DataFrame:
    """Every artist -> song -> album path for an exact artist name."""
    rows = match_path(
        g, "a", "ARTIST", [Hop("rel_performs", "s"), Hop("rel_song_in_album", "b")],
        where=F.col("a_name") == g.text(artist_name),
        properties={"a", "s"},
    )
    return _path_rows(g, rows)


def artist_album_tracks(g: PropertyGraph, artist_name, album_name) -> DataFrame:
    return artist_songs_albums(g, artist_name).where(F.col("album_name") == g.text(album_name))


def artist_albums(g: PropertyGraph, artist_name) -> DataFrame:
    return artist_album_triangles(g, artist_name).select("album_name").distinct()


def songs_per_year(g: PropertyGraph) -> DataFrame:
    """RELEASED_ON edges per year, parallel edges counted, by year."""
    return (
        g.edge("rel_song_year").groupBy(F.col("dst").alias("year"))
        .agg(F.count("*").alias("count_songs"))
        .orderBy("year")
    )


def busiest_years(g: PropertyGraph) -> DataFrame:
    return songs_per_year(g).orderBy(F.desc("count_songs"), F.asc("year"))


def songs_per_artist(g: PropertyGraph) -> DataFrame:
    """PERFORMS edges per artist name (namesakes pooled, NULL names one group)."""
    per_id = g.edge("rel_performs").groupBy("src").agg(F.count("*").alias("n"))
    return (
        per_id.join(g.node("ARTIST"), per_id["src"] == F.col("id"))
        .groupBy(F.col("name").alias("artist_name"))
        .agg(F.sum("n").alias("count_songs"))
        .orderBy(F.desc("count_songs"), F.asc_nulls_first("artist_name"))
    )


def songs_albums_per_artist(g: PropertyGraph) -> DataFrame:
    """Distinct songs and albums over artist -> song -> album paths, per artist name."""
    rows = match_path(g, "a", "ARTIST", [Hop("rel_performs", "s"), Hop("rel_song_in_album", "b")],
                      properties={"a"})
    return (
        rows.groupBy(F.col("a_name").alias("artist_name"))
        .agg(
            F.count_distinct(f"s_{g.keys['SONG']}").alias("count_songs"),
            F.count_distinct("b_name").alias("count_albums"),
        )
        .orderBy(F.desc("count_songs"), F.asc_nulls_first("artist_name"))
    )


def songs_by_title(g: PropertyGraph, title) -> DataFrame:
    """Artist/song pairs whose song title equals ``title`` ignoring case (no trimming)."""
    rows = match_path(
        g, "a", "ARTIST", [Hop("rel_performs", "s")],
        where=F.lower(F.col("s_title")) == F.lower(g.text(title)),
    )
    return rows.select(
        F.col("a_id").alias("artist_id"),
        F.col("a_name").alias("artist_name"),
        F.col(f"s_{g.keys['SONG']}").alias("track_id"),
        F.col("s_songid").alias("song_id"),
        F.col("s_title").alias("title"),
    )


def similar_songs_with_artists(g: PropertyGraph, title) -> DataFrame:
    """a1 -PERFORMS-> s -SIMILAR_TO-> s2 <-PERFORMS- a2 for an exact title; edges not reused."""
    rows = match_path(
        g, "a1", "ARTIST",
        [Hop("rel_performs", "s"), Hop("rel_similar_songs", "s2", name="r"),
         Hop("rel_performs", "a2", direction="in")],
        where=F.col("s_title") == g.text(title),
        unique_edges=True,
        properties={"a1", "s"},
    )
    return rows.select(
        F.col("a1_id").alias("artist_id"),
        F.col(f"s_{g.keys['SONG']}").alias("track_id"),
        F.col(f"s2_{g.keys['SONG']}").alias("similar_track_id"),
        F.col("a2_id").alias("similar_artist_id"),
        F.col("r_weight").alias("weight"),
    )


def node_summary(g: PropertyGraph) -> DataFrame:
    """Loaded node count per label; a label without nodes gives 0."""
    parts = [g.node(t.label).agg(F.count("*").alias("node_count")).select(
        F.lit(t.label).alias("label"), "node_count") for t in NODE_TABLES]
    return union_all(parts)


def edge_summary(g: PropertyGraph) -> DataFrame:
    """Edge count per (source label, type, target label), tables with edges only."""
    parts = [
        g.edge(t.name).agg(F.count("*").alias("edge_count")).select(
            F.lit(t.src_label).alias("src_label"), F.lit(t.rel_type).alias("rel_type"),
            F.lit(t.dst_label).alias("dst_label"), "edge_count")
        for t in EDGE_TABLES
    ]
    return union_all(parts).where("edge_count > 0")


def graph_summary(g: PropertyGraph) -> DataFrame:
    """Node counts per label and edge counts per edge table, as one table."""
    nodes = node_summary(g).select(
        F.col("label").alias("src_label"), F.lit(None).cast("string").alias("rel_type"),
        F.lit(None).cast("string").alias("dst_label"), F.col("node_count").alias("item_count"))
    edges = union_all([
        g.edge(t.name).agg(F.count("*").alias("item_count")).select(
            F.lit(t.src_label).alias("src_label"), F.lit(t.rel_type).alias("rel_type"),
            F.lit(t.dst_label).alias("dst_label"), "item_count")
        for t in EDGE_TABLES
    ])
    return nodes.unionByName(edges)


def find_artists_by_name(g: PropertyGraph, name, ignore_case: bool = True) -> DataFrame:
    artists = g.node("ARTIST")
    value = g.text(name)
    cond = F.lower(F.col("name")) == F.lower(value) if ignore_case else F.col("name") == value
    return artists.where(cond).select("id", "idmb", "id7d", "name")


def has_tag_edges_all(g: PropertyGraph) -> DataFrame:
    return edges_of_type(g, "HAS_TAG").select(
        "src_label", "src", F.col("dst").alias("tag"), "frq", "weight")


def similar_to_edges_all(g: PropertyGraph) -> DataFrame:
    return edges_of_type(g, "SIMILAR_TO").select(
        F.col("src_label").alias("label"), "src", "dst", "weight")


def node_degrees(g: PropertyGraph) -> DataFrame:
    """Out- and in-degree of every loaded node over all edge tables.

    Each edge is read once and gives a row for either end; partial
    aggregation absorbs hub nodes before the one shuffle of these rows, and
    the counts are attached to the node list with a left join.
    """
    def end(label: str, key: str, out: int) -> Column:
        return F.struct(
            F.lit(label).alias("label"), key_as_text(F.col(key)).alias("node_key"),
            F.lit(out).cast("bigint").alias("o"), F.lit(1 - out).cast("bigint").alias("i"))

    ends = union_all([
        g.edge(t.name).select(F.inline(F.array(end(t.src_label, "src", 1), end(t.dst_label, "dst", 0)))) for t in EDGE_TABLES
    ])
    degrees = ends.groupBy("label", "node_key").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
    nodes = union_all([
        g.node(t.label).select(F.lit(t.label).alias("label"), key_as_text(F.col(g.keys[t.label])).alias("node_key"))
        for t in NODE_TABLES
    ])
    return nodes.join(degrees, ["label", "node_key"], "left").select(
        "label", "node_key",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def orphan_nodes(g: PropertyGraph) -> DataFrame:
    return node_degrees(g).where("out_degree = 0 AND in_degree = 0").select("label", "node_key")


def duplicate_song_tracks(g: PropertyGraph) -> DataFrame:
    """Song ids carried by more than one SONG node, with their sorted track ids."""
    return (
        g.node("SONG").where(F.col("songid").isNotNull())
        .groupBy(F.col("songid").alias("song_id"))
        .agg(F.sort_array(F.collect_list("trackid")).alias("track_ids"))
        .where(F.size("track_ids") > 1)
        .select("song_id", "track_ids", F.size("track_ids").alias("track_count"))
    )


def title_variants(g: PropertyGraph) -> DataFrame:
    """Case-insensitive titles performed by several artists, with their spellings."""
    rows = match_path(g, "a", "ARTIST", [Hop("rel_performs", "s")],
                      where=F.col("s_title").isNotNull())
    return (
        rows.select(F.lower("s_title").alias("title_key"), "s_title", "a_id", f"s_{g.keys['SONG']}")
        .groupBy("title_key")
        .agg(
            F.sort_array(F.collect_set("s_title")).alias("spellings"),
            F.count_distinct("a_id").alias("artist_count"),
            F.count_distinct(f"s_{g.keys['SONG']}").alias("song_count"),
        )
        .where("artist_count >= 2")
    )


def tag_song_counts(g: PropertyGraph) -> DataFrame:
    """Distinct songs and artists with a HAS_TAG edge, per loaded tag."""
    songs = g.edge("rel_song_has_tag").select("src", "dst").distinct().groupBy("dst").agg(
        F.count("*").alias("song_count"))
    artists = g.edge("rel_artist_has_tag").select("src", "dst").distinct().groupBy("dst").agg(
        F.count("*").alias("artist_count"))
    tags = g.node("TAG")
    return (
        tags.join(songs, tags["tag"] == songs["dst"], "left").drop("dst")
        .join(artists, tags["tag"] == artists["dst"], "left")
        .select(
            "tag",
            F.coalesce("song_count", F.lit(0)).alias("song_count"),
            F.coalesce("artist_count", F.lit(0)).alias("artist_count"),
        )
    )


def album_artist_counts(g: PropertyGraph) -> DataFrame:
    """Distinct artists (HAS_ALBUM) and songs (IN_ALBUM) per loaded album."""
    artists = g.edge("rel_artist_has_album").select("src", "dst").distinct().groupBy("dst").agg(
        F.count("*").alias("artist_count"))
    songs = g.edge("rel_song_in_album").select("src", "dst").distinct().groupBy("dst").agg(
        F.count("*").alias("song_count"))
    albums = g.node("ALBUM")
    return (
        albums.join(artists, albums["name"] == artists["dst"], "left").drop("dst")
        .join(songs, albums["name"] == songs["dst"], "left")
        .select(
            F.col("name").alias("album_name"),
            F.coalesce("artist_count", F.lit(0)).alias("artist_count"),
            F.coalesce("song_count", F.lit(0)).alias("song_count"),
        )
    )


def year_tag_counts(g: PropertyGraph) -> DataFrame:
    """Distinct songs per (release year, tag)."""
    years = g.edge("rel_song_year").select(F.col("src").alias("song"), F.col("dst").alias("year")).distinct()
    tags = g.edge("rel_song_has_tag").select(F.col("src").alias("song"), F.col("dst").alias("tag")).distinct()
    return years.join(tags, "song").groupBy("year", "tag").agg(F.count("*").alias("song_count"))


def reciprocal_similar_artists(g: PropertyGraph) -> DataFrame:
    """Unordered artist pairs with a SIMILAR_TO edge in each direction.

    Each directed pair is put in canonical order with a direction flag; a
    pair is reciprocal when both flags occur.  One aggregation, no self-join.
    """
    e = g.edge("rel_similar_artists").where(F.col("src") != F.col("dst"))
    canon = e.select(
        F.least("src", "dst").alias("artist_id_a"),
        F.greatest("src", "dst").alias("artist_id_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    ).distinct()
    return (
        canon.groupBy("artist_id_a", "artist_id_b")
        .agg(F.count("*").alias("dirs"))
        .where("dirs = 2")
        .select("artist_id_a", "artist_id_b")
    )


def _id(value: Column | str) -> Column:
    """An id to compare with stored ones; ids keep their case under both profiles."""
    return value if isinstance(value, Column) else F.lit(value)


def similar_songs_two_hops(g: PropertyGraph, track_id) -> DataFrame:
    """Songs t != s reachable by exactly two SIMILAR_TO edges s -> m -> t, with path counts.

    Only edges leaving the seed's direct neighbours are read (a semi-join
    before any aggregation), and they are counted per (middle, target)
    before the join, so a hub middle song contributes one row per target.
    """
    e = g.edge("rel_similar_songs").select("src", "dst")
    first = e.where(F.col("src") == _id(track_id)).groupBy(F.col("dst").alias("m")).agg(
        F.count("*").alias("p1"))
    second = (
        e.join(first.select(F.col("m").alias("src")), "src", "left_semi")
        .groupBy(F.col("src").alias("m"), F.col("dst").alias("t")).agg(F.count("*").alias("p2"))
    )
    return (
        first.join(second, "m")
        .where(F.col("t") != _id(track_id))
        .groupBy("t")
        .agg(F.sum(F.col("p1") * F.col("p2")).alias("paths"))
        .select(_id(track_id).alias("track_id"), F.col("t").alias("reached_track_id"), "paths")
    )


def songs_sharing_tags(g: PropertyGraph, track_id, min_shared: int) -> DataFrame:
    """Other songs whose tag sets share at least ``min_shared`` tags with one song's.

    Edges are first restricted to the seed's tags (a semi-join), so only
    songs that share a tag are de-duplicated and counted.
    """
    edges = g.edge("rel_song_has_tag").select("src", "dst")
    mine = edges.where(F.col("src") == _id(track_id)).select(F.col("dst").alias("tag")).distinct()
    return (
        edges.where(F.col("src") != _id(track_id))
        .join(mine.select(F.col("tag").alias("dst")), "dst", "left_semi")
        .distinct()
        .groupBy(F.col("src").alias("other_track_id"))
        .agg(F.count("*").alias("shared_tags"))
        .where(F.col("shared_tags") >= F.lit(min_shared))
        .select(_id(track_id).alias("track_id"), "other_track_id", "shared_tags")
    )


def smallest_source_with(g: PropertyGraph, edge_name: str) -> Column:
    """The smallest source key of an edge table, as a scalar subquery."""
    return g.edge(edge_name).agg(F.min("src")).scalar()

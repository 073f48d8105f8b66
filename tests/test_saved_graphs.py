"""Graphs saved to a folder: queries on both profiles, deliveries of new files, interrupted writes."""

import pytest
from pyspark.sql import functions as F

from tunegraph.operators.graph import Hop, PropertyGraph, match_path
from tunegraph.operators.merging import MERGE_KEYS
from tunegraph.plans import common, graph_queries, merging
from tunegraph.schema import EDGE_TABLES, NODE_TABLES
from tunegraph.sinks.graph import save_graph
from tunegraph.sources.graph import NoGraph, load_graph


def _graph(spark, nodes, edges, **settings):
    """A graph with the given rows, made up for the test; all other tables are empty."""
    return PropertyGraph(
        {t.label: spark.createDataFrame(nodes.get(t.label, []), t.graph_schema()) for t in NODE_TABLES},
        {t.name: spark.createDataFrame(edges.get(t.name, []), t.schema()) for t in EDGE_TABLES},
        **settings,
    )


def _song(song_id, track_id, title):
    return (song_id, track_id, title, None, None, None, None)


def test_paths_follow_song_ids_on_a_merge_graph(spark, scratch):
    g = _graph(
        spark,
        {"ARTIST": [("A", None, None, "ann")], "SONG": [_song("S1", "T1", "one"), _song("S2", "T2", "two")],
         "ALBUM": [("best",)]},
        {"rel_performs": [("A", "S1"), ("A", "S2")], "rel_song_in_album": [("S1", "best")],
         "rel_artist_has_album": [("A", "best")], "rel_similar_songs": [("S1", "S2", 0.5)]},
        keys=MERGE_KEYS, lower_case=True,
    )
    save_graph(g, scratch)
    triangles = graph_queries.artist_album_triangles(spark, None, "ANN", graph_dir=scratch).collect()
    assert [tuple(r) for r in triangles] == [("A", "ann", "S1", "one", "best")]
    similar = graph_queries.similar_songs_with_artists(spark, None, "One", graph_dir=scratch).collect()
    assert [(r.track_id, r.similar_track_id, r.weight) for r in similar] == [("S1", "S2", 0.5)]


def test_parallel_edges_are_different_edges(spark):
    g = _graph(spark, {"ARTIST": [("A", None, None, "ann")], "SONG": [_song("S", "T", "one")]},
               {"rel_performs": [("A", "T")] * 3})
    there_and_back = [Hop("rel_performs", "s"), Hop("rel_performs", "b", direction="in")]
    assert match_path(g, "a", "ARTIST", there_and_back, unique_edges=True).count() == 3 * 2
    assert match_path(g, "a", "ARTIST", there_and_back).count() == 3 * 3


def test_a_half_written_graph_is_no_graph_and_can_be_written_again(spark, scratch):
    g = _graph(spark, {"YEAR": [(1999,)]}, {})
    broken = _graph(spark, {}, {})
    broken.edges["rel_song_year"] = broken.edge("rel_song_year").unionByName(
        spark.range(1).select(F.raise_error(F.lit("stop")).cast("string").alias("src"), F.lit(1).alias("dst")))
    with pytest.raises(Exception, match="stop"):
        save_graph(broken, scratch)
    with pytest.raises(NoGraph):
        load_graph(spark, scratch)
    save_graph(g, scratch)
    assert load_graph(spark, scratch).node("YEAR").count() == 1


def test_new_files_link_to_stored_nodes(spark, small_dir, scratch):
    raw = common.inputs(spark, small_dir)
    stored = merging.run_merge(spark, common.early_delivery(raw), None, f"{scratch}/a")
    late = common.late_delivery(raw)
    merged = merging.add_delivery(spark, late, f"{scratch}/a", f"{scratch}/b")
    songs = {r.trackid: r.songid for r in merged.node("SONG").collect()}
    assert {r.songid for r in stored.node("SONG").collect()} <= set(songs.values())
    staged = common.staging(late, song_key="song_id")["rel_similar_songs"].collect()
    wanted = {(songs[r.src], songs[r.dst]) for r in staged if r.src in songs and r.dst in songs}
    found = {(r.src, r.dst) for r in merged.edge("rel_similar_songs").collect()}
    assert found == wanted | {(r.src, r.dst) for r in stored.edge("rel_similar_songs").collect()}
    again = merging.add_delivery(spark, late, f"{scratch}/b", f"{scratch}/c")
    assert {n: d.count() for n, d in again.tables().items()} == {n: d.count() for n, d in merged.tables().items()}


def test_saved_answers_equal_those_of_each_query(spark, small_dir):
    answers = graph_queries.graph_query_from_saved_snapshot(spark, small_dir).collect()
    for name in ("songs_per_year", "artist_songs_albums", "similar_songs_with_artists", "edge_summary"):
        rows = getattr(graph_queries, name)(spark, small_dir)
        own = [[None if v is None else str(v) for c, v in r.asDict().items() if c != "weight"] for r in rows.collect()]
        assert sorted(map(repr, own)) == sorted(repr(a.row_values) for a in answers if a.query == name), name


def test_song_ids_keep_their_case_in_graphs_with_lower_case_names(spark):
    from tunegraph.operators import queries
    from tunegraph.operators.graph import PropertyGraph
    from tunegraph.schema import EDGES_BY_NAME

    similar = [("SOA", "SOB", 1.0), ("SOB", "SOC", 1.0)]
    tags = [(song, tag, 1.0) for song in ("SOA", "SOB") for tag in ("x", "y")]
    g = PropertyGraph({}, {
        "rel_similar_songs": spark.createDataFrame(similar, EDGES_BY_NAME["rel_similar_songs"].schema()),
        "rel_song_has_tag": spark.createDataFrame(tags, EDGES_BY_NAME["rel_song_has_tag"].schema()),
    }, {}, True)
    assert [tuple(r) for r in queries.similar_songs_two_hops(g, "SOA").collect()] == [("SOA", "SOC", 1)]
    assert [tuple(r) for r in queries.songs_sharing_tags(g, "SOA", 2).collect()] == [("SOA", "SOB", 2)]

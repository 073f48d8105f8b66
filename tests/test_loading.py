"""Bulk and merge loading rules, and their laws, on hand-built staging tables."""

import re

from pyspark.sql import functions as F

from tunegraph.operators import loading, merging, queries
from tunegraph.operators.graph import PropertyGraph
from tunegraph.operators.staging import staging_tables
from tunegraph.plans import common
from tunegraph.plans.merging import merge_graph
from tunegraph.schema import EDGE_TABLES, EDGES_BY_NAME, NODE_TABLES, TRACK_RECORDS_SCHEMA
from datetime import datetime, timezone

T0 = datetime(2011, 3, 1, tzinfo=timezone.utc)


def _tracks(spark):
    def t(tid, sid, artist, name, title, year, album, similar=(), terms=("rock",)):
        return (f"d/{tid}", tid, sid, artist, "", 7, name, title, 0.1, 100.0, 0.2, -3.0, year, album,
                list(similar), list(terms), [1.0] * len(terms), [0.0] * len(terms), T0)

    rows = [
        t("TR1", "SO1", "AR1", "Band", "Blue", 1990, "Greatest Hits", similar=("AR2", "AR9", "AR1")),
        t("TR2", "SO1", "AR1", "Band;Guest", "BLUE", 0, "GREATEST HITS"),  # same song id, other credit
        t("TR3", "SO3", "AR2", "Other", "Red", -1, "", terms=("Rock", "1990")),
        t("TR4", "SO4", "AR2", "Other", "Green", 1991, "Greatest Hits"),
    ]
    return spark.createDataFrame(rows, TRACK_RECORDS_SCHEMA)


def _docs(spark):
    rows = [
        ("t/1", "TR1", "Band", "Blue", "", [["TR2", 0.5], ["TR2", 0.25], ["TR1", 1.0], ["TRX", 0.1]],
         [["rock", 50.0], ["Rock", 25.0], ["", 25.0]], T0),
        ("t/9", "TR9", "Ghost", "None", "", [], [["pop", 0.0]], T0),  # a document without a track
    ]
    schema = "path string, track_id string, artist string, title string, crawl_time string, " \
             "similars array<struct<track_id:string,score:double>>, " \
             "tags array<struct<tag:string,weight:double>>, file_mtime timestamp"
    return spark.createDataFrame(rows, schema)


def test_bulk_rules_and_law(spark):
    st = staging_tables(_tracks(spark), _docs(spark))
    load = loading.bulk_load(st)
    counts = {r.table_name: (r.loaded, r.rejected) for r in load.counts().collect()}
    staged = {name: st[name].count() for name in st}
    assert all(sum(counts[n]) == staged[n] for n in staged)
    assert counts["nodes_artists"] == (2, 1)  # AR1 has two credits: one wins
    assert counts["nodes_albums"] == (2, 1)  # '' is a blank key
    assert counts["nodes_years"] == (2, 0)
    assert counts["rel_song_year"] == (2, 1)  # year -1 dangles
    assert counts["rel_similar_songs"] == (3, 1)  # parallel edges and self-loops load, TRX dangles
    assert counts["rel_song_has_tag"] == (2, 1)  # TR9 is not a song
    winner = load.graph.node("ARTIST").where("id = 'AR1'").first()
    assert winner.name == "Band"
    tags = {r.dst: r.weight for r in load.graph.edge("rel_song_has_tag").collect()}
    assert tags == {"rock": 0.5, "Rock": 0.25}
    tag_nodes = {r.tag for r in load.graph.node("TAG").collect()}
    assert {"rock", "Rock", "1990", "pop"} <= tag_nodes
    for t in ("ARTIST", "SONG", "ALBUM", "YEAR", "TAG"):
        df = load.graph.node(t)
        key = df.columns[0] if t != "SONG" else "trackid"
        assert df.count() == df.select(key).distinct().count()
    missing = {(r.table_name, r.missing) for r in load.dangling_edges().collect()}
    assert ("rel_song_year", "target") in missing and ("rel_song_has_tag", "source") in missing


def test_merge_profile_and_idempotence(spark):
    st = staging_tables(_tracks(spark), _docs(spark), song_key="song_id")
    g = merging.merge_batch(st)
    assert g.node("SONG").count() == 3  # SO1 keeps one track (TR1)
    assert {r.tag for r in g.node("TAG").collect()} == {"rock", "1990", "pop"}
    assert {r.name for r in g.node("ALBUM").collect()} == {"greatest hits"}
    sims = {(r.src, r.dst): r.weight for r in g.edge("rel_similar_songs").collect()}
    assert sims == {("SO1", "SO1"): 1.0}  # TR2 is not the kept track of SO1; its edges vanish
    song_tags = {(r.src, r.dst): r.weight for r in g.edge("rel_song_has_tag").collect()}
    assert song_tags == {("SO1", "rock"): 0.25}
    once = merging.table_counts(g).collect()
    twice = merging.table_counts(merging.merge_into(g, merging.merge_batch(st))).collect()
    assert sorted(once) == sorted(twice)


def test_snapshot_diff_counts_multisets(spark):
    st_old = staging_tables(_tracks(spark).where("track_id <> 'TR4'"), _docs(spark))
    st_new = staging_tables(_tracks(spark), _docs(spark))
    diff = {r.table_name: (r.added, r.removed) for r in merging.snapshot_diff(
        loading.bulk_load(st_old).graph, loading.bulk_load(st_new).graph).collect()}
    assert diff["nodes_songs"] == (1, 0)
    assert diff["nodes_years"] == (1, 0)
    assert diff["rel_similar_songs"] == (0, 0)


def test_tolerance(spark):
    report = spark.createDataFrame([("t", "blank_key", 3)], "table_name string, reason string, rejected bigint")
    assert loading.fail_above_tolerance(report, 3).count() == 1
    try:
        loading.fail_above_tolerance(report, 2).collect()
    except Exception as e:  # raised by the plan itself
        assert "tolerance" in str(e)
    else:
        raise AssertionError("expected the load to fail above its tolerance")


def test_single_table_job_prunes_columns(spark, small_dir):
    from tunegraph.plans import extraction

    df = extraction.year_nodes(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "similar_artists" not in plan and "artist_name" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert df.where(F.col("year") <= 0).count() == 0


def test_bulk_import_job_writes_graph_and_rejects(spark, scratch):
    import pytest as _pytest

    from tunegraph.plans.loading import run_bulk_import
    from tunegraph.sinks.graph import TargetExists
    from tunegraph.sources.graph import load_graph, load_rejects

    st = staging_tables(_tracks(spark), _docs(spark))
    counts = {r.table_name: r.loaded for r in run_bulk_import(spark, st, scratch).collect()}
    back = load_graph(spark, scratch)
    assert {name: df.count() for name, df in back.tables().items()} == counts
    rejects = load_rejects(spark, scratch)
    assert rejects.where("table_name = 'rel_song_year' AND reason = 'missing_target'").count() == 1
    with _pytest.raises(TargetExists):
        run_bulk_import(spark, st, scratch)
    with _pytest.raises(loading.TooManyRejects):
        run_bulk_import(spark, st, f"{scratch}-strict", tolerance=0)


def _plan_without_broadcasts(spark, build) -> str:
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_attached_edges_collapse_without_another_shuffle(spark):
    st = staging_tables(_tracks(spark), _docs(spark), song_key="song_id")
    for name in ("rel_similar_songs", "rel_song_has_tag"):
        plan = _plan_without_broadcasts(spark, lambda name=name: merging.merge_batch(st).edge(name))
        assert "hashpartitioning(src_track" in plan and not re.search(r"hashpartitioning\(\w+#\d+, dst#", plan)


def test_sources_of_document_edges_are_looked_up_once_each(spark):
    edges = spark.createDataFrame(
        [("TR1", "TR2", 0.5), ("TR1", "TRX", 0.5), ("TR9", "TR1", 0.5), (None, "TR1", 0.5), ("", None, 0.5)],
        "src string, dst string, weight double")
    songs = spark.createDataFrame([("TR1",), ("TR2",)], "trackid string")
    table = EDGES_BY_NAME["rel_similar_songs"]
    marked = loading.mark_edges(edges, table, songs, songs)
    assert [r.status for r in marked.orderBy(F.desc("src"), "dst").collect()] == [
        "missing_source", None, "missing_target", "missing_both", "missing_source"]
    assert "hashpartitioning(src" not in _plan_without_broadcasts(spark, lambda: loading.mark_edges(edges, table, songs, songs))


def test_degrees_take_one_shuffle_of_edge_ends(spark):
    rows = {"nodes_artists": [(f"AR{i}", None, None, None) for i in (1, 2, 3)],
            "nodes_years": [(2001,), (2002,)], "nodes_albums": [("A",), ("B",)],
            "rel_similar_artists": [("AR1", "AR1"), ("AR1", "AR2"), ("AR1", "AR2")], "rel_song_year": [("TR1", 2001)]}
    g = PropertyGraph(
        {t.label: spark.createDataFrame(rows.get(t.name, []), t.graph_schema()) for t in NODE_TABLES},
        {t.name: spark.createDataFrame(rows.get(t.name, []), t.schema()) for t in EDGE_TABLES})
    got = {(r.label, r.node_key): (r.out_degree, r.in_degree) for r in queries.node_degrees(g).collect()}
    assert got == {
        ("ARTIST", "AR1"): (3, 1), ("ARTIST", "AR2"): (0, 2), ("ARTIST", "AR3"): (0, 0),
        ("YEAR", "2001"): (0, 1), ("YEAR", "2002"): (0, 0), ("ALBUM", "A"): (0, 0), ("ALBUM", "B"): (0, 0)}
    assert "hashpartitioning(src" not in _plan_without_broadcasts(spark, lambda: queries.node_degrees(g))


def test_edges_that_are_read_once_are_not_written(spark, small_dir):
    raw = common.inputs(spark, small_dir)
    common.bulk(raw, edges_once=True).counts()
    merge_graph(raw).edge("rel_similar_songs")
    assert "bulk:nodes_songs" in raw.written and not [name for name in raw.written if ":rel_" in name]


def test_loaded_rows_are_written_once(spark, scratch):
    from tunegraph.plans.loading import run_bulk_import
    from tunegraph.session import shared_dir
    from tunegraph.sinks.fs import list_names
    from tunegraph.sources.graph import load_graph, load_rejects

    shared = shared_dir(spark)
    before = set(list_names(spark, shared))
    counts = run_bulk_import(spark, staging_tables(_tracks(spark), _docs(spark)), scratch)
    new = [name for name in list_names(spark, shared) if name not in before and name.startswith("stage-")]
    assert new and not [name for name in new if "status" in spark.read.parquet(f"{shared}/{name}").columns]
    rejected = {r.table_name: r["count"] for r in load_rejects(spark, scratch).groupBy("table_name").count().collect()}
    assert rejected == {r.table_name: r.rejected for r in counts.collect() if r.rejected}
    assert load_graph(spark, scratch).edge("rel_similar_songs").columns == ["src", "dst", "weight"]


def test_tables_for_several_readers_are_shuffled_once(spark, small_dir):
    staged = common.written_once(common.staging(common.inputs(spark, small_dir), materialize=True))
    for name in ("rel_artist_has_tag", "rel_similar_songs"):
        assert "Exchange" not in staged[name]._jdf.queryExecution().executedPlan().toString()

"""Laws of the jobs without a fixed SQL answer, checked on the small and odd tables."""

import numpy as np
import pytest

from tunegraph.operators import merging as mg
from tunegraph.plans import common, merging


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _keys(g):
    out = {}
    for name, df in g.tables().items():
        cols = [mg.MERGE_KEYS[t] for t in mg.MERGE_KEYS if name == {
            "ARTIST": "nodes_artists", "SONG": "nodes_songs", "ALBUM": "nodes_albums",
            "YEAR": "nodes_years", "TAG": "nodes_tags"}[t]] or ["src", "dst"]
        out[name] = {tuple(r) for r in df.select(*cols).collect()}
    return out


def test_merge_increment_is_union_and_idempotent(spark, data_dir, scratch):
    raw = common.inputs(spark, data_dir)
    a = merging.merge_graph(common.early_delivery(raw))
    b = merging.merge_graph(raw)
    first = merging.run_merge(spark, common.early_delivery(raw), None, f"{scratch}/a")
    second = merging.run_merge(spark, raw, f"{scratch}/a", f"{scratch}/b")
    again = merging.run_merge(spark, raw, f"{scratch}/b", f"{scratch}/c")
    ka, kb, k2, k3 = _keys(a), _keys(b), _keys(second), _keys(again)
    assert _keys(first) == ka
    for name in ka:
        assert k2[name] == ka[name] | kb[name], name
        assert k3[name] == k2[name], name
    counts = {r.table_name: r.row_count for r in merging.merge_graph_increment(spark, data_dir).collect()}
    assert counts == {name: len(k2[name]) for name in k2}


def test_snapshot_diff_matches_counts(spark, data_dir):
    raw = common.inputs(spark, data_dir)
    old, new = common.bulk(common.early_delivery(raw)).graph, common.bulk(raw).graph
    diff = {r.table_name: (r.added, r.removed) for r in merging.graph_snapshot_diff(spark, data_dir).collect()}
    for name, df in new.tables().items():
        added, removed = diff[name]
        assert df.count() - old.tables()[name].count() == added - removed, name

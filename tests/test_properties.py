"""Properties of the bulk load over random small staging tables (hypothesis)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunegraph.operators.loading import bulk_load
from tunegraph.schema import EDGE_TABLES, NODE_TABLES

ids = st.sampled_from(["A", "B", "C", "", None])
texts = st.sampled_from(["x", "X", "", None, "y, z"])
years = st.sampled_from([1990, 2000, 0, -1, None])
weights = st.sampled_from([0.5, 0.0, None])

ROWS = {
    "nodes_artists": st.tuples(ids, texts, st.sampled_from([1, 2, None]), texts),
    "nodes_songs": st.tuples(ids, ids, texts, weights, weights, weights, weights),
    "nodes_albums": st.tuples(texts),
    "nodes_years": st.tuples(years),
    "nodes_tags": st.tuples(texts),
    "rel_similar_artists": st.tuples(ids, ids),
    "rel_performs": st.tuples(ids, ids),
    "rel_artist_has_album": st.tuples(ids, texts),
    "rel_artist_has_tag": st.tuples(ids, texts, weights, weights),
    "rel_song_in_album": st.tuples(ids, texts),
    "rel_similar_songs": st.tuples(ids, ids, weights),
    "rel_song_has_tag": st.tuples(ids, texts, weights),
    "rel_song_year": st.tuples(ids, years),
}
SCHEMAS = {t.name: t.staging_schema() for t in NODE_TABLES} | {t.name: t.schema() for t in EDGE_TABLES}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.fixed_dictionaries({name: st.lists(rows, max_size=6) for name, rows in ROWS.items()}))
def test_bulk_load_laws(spark, tables):
    staged = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    load = bulk_load(staged)
    counts = {r.table_name: (r.loaded, r.rejected) for r in load.counts().collect()}
    for name, rows in tables.items():
        assert sum(counts[name]) == len(rows), name
    keys = {}
    for t in NODE_TABLES:
        got = [r[0] for r in load.graph.node(t.label).select(t.graph_key).collect()]
        assert len(got) == len(set(got)) and None not in got and "" not in got
        keys[t.label] = set(got)
    dangling = Counter((r.table_name, r.src, r.dst) for r in load.dangling_edges().collect())
    for t in EDGE_TABLES:
        loaded = load.graph.edge(t.name).collect()
        assert all(r.src in keys[t.src_label] and r.dst in keys[t.dst_label] for r in loaded)
        staged_pairs = Counter(
            (t.name, None if r[0] in ("", None) else r[0], None if r[1] in ("", None) else str(r[1]))
            for r in tables[t.name])
        loaded_pairs = Counter((t.name, r.src, str(r.dst)) for r in loaded)
        ours = Counter({k: v for k, v in dangling.items() if k[0] == t.name})
        assert loaded_pairs + ours == staged_pairs, t.name

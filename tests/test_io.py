"""Round trips through every sink, and the laws of manifests and upserts."""

import math

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tunegraph.operators.graph import PropertyGraph
from tunegraph.schema import EDGE_TABLES, NODE_TABLES, STAGING_ORDER
from tunegraph.sinks import csv as csv_sink, fs
from tunegraph.sinks.graph import TargetExists, save_graph
from tunegraph.sources.csv import read_import_bundle, read_staging_csv
from tunegraph.sources.graph import load_graph

AWKWARD = ['plain', 'comma, inside', 'quote " inside', 'new\nline', '  padded  ', 'Café ñ 日本', '"', ',']


def _staging_with_awkward_text(spark):
    tables = {}
    for t in NODE_TABLES:
        tables[t.name] = spark.createDataFrame([], t.staging_schema())
    for t in EDGE_TABLES:
        tables[t.name] = spark.createDataFrame([], t.schema())
    songs = [("SO1", f"TR{i}", text, 0.5, 100.0 + i, 0.25, -1.0) for i, text in enumerate(AWKWARD)]
    songs.append(("SO2", "TRN", None, None, None, None, None))
    tables["nodes_songs"] = spark.createDataFrame(songs, NODE_TABLES[1].staging_schema())
    tables["nodes_years"] = spark.createDataFrame([(1990,), (2001,)], "year int")
    tables["nodes_tags"] = spark.createDataFrame([("rock",), (None,), ("a,b",)], "tag string")  # NULL row survives
    tables["rel_song_year"] = spark.createDataFrame([("TR1", 1990), ("TR1", 1990)], "src string, dst int")
    tables["rel_song_has_tag"] = spark.createDataFrame([("TR1", "a,b", 0.5), ("TR2", 'q"q', None)],
                                                       "src string, dst string, weight double")
    return tables


def test_headed_csv_round_trip(spark, scratch):
    tables = _staging_with_awkward_text(spark)
    csv_sink.write_headed_csv(tables, scratch)
    back = read_staging_csv(spark, scratch)
    for name in STAGING_ORDER:
        assert back[name].columns == tables[name].columns
        assert normalized(back[name].collect()) == normalized(tables[name].collect()), name
    with open_header(spark, f"{scratch}/nodes_songs") as header:
        assert header == "song_id,track_id,song_name,danceability,duration,energy,loudness"
    names = [n for n in fs.list_names(spark, f"{scratch}/nodes_songs") if n.startswith("part-")]
    assert names and all(n.endswith(".csv.gz") for n in names)


class open_header:
    def __init__(self, spark, folder):
        self.lines = spark.read.text(folder).limit(1).collect()

    def __enter__(self):
        return self.lines[0].value

    def __exit__(self, *exc):
        return False


def test_import_bundle_round_trip(spark, scratch):
    tables = _staging_with_awkward_text(spark)
    csv_sink.write_import_bundle(spark, tables, scratch)
    names = fs.list_names(spark, scratch)
    assert "hdr-song.csv" in names and "song-000" in names
    assert not any(n.startswith("part-") for n in names)
    back = read_import_bundle(spark, scratch)
    for name in STAGING_ORDER:
        assert normalized(back[name].collect()) == normalized(tables[name].collect()), name


def test_graph_save_and_load_round_trip(spark, scratch):
    tables = _staging_with_awkward_text(spark)
    g = PropertyGraph(
        {t.label: tables[t.name].toDF(*t.graph_columns) for t in NODE_TABLES},
        {t.name: tables[t.name] for t in EDGE_TABLES},
    )
    g.nodes["SONG"] = g.nodes["SONG"].withColumn("energy", F.when(F.col("trackid") == "TR3", F.lit(float("nan")))
                                                 .otherwise(F.col("energy")))
    save_graph(g, scratch)
    with pytest.raises(TargetExists):
        save_graph(g, scratch)
    back = load_graph(spark, scratch)
    for name, df in g.tables().items():
        assert back.tables()[name].schema == df.schema, name
        assert normalized(back.tables()[name].collect()) == normalized(df.collect()), name
    nan_rows = back.node("SONG").where(F.isnan("energy")).collect()
    assert len(nan_rows) == 1 and math.isnan(nan_rows[0].energy)

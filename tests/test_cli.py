"""The import commands."""


def test_import_command_saves_a_graph(spark, scratch, capsys):
    from tunegraph import cli
    from tunegraph.schema import STAGING_ORDER
    from tunegraph.sinks.staging import write_staging
    from tunegraph.sources.csv import staging_schema
    from tunegraph.sources.graph import load_graph

    tables = {name: spark.createDataFrame([], staging_schema(name)) for name in STAGING_ORDER}
    tables["nodes_tags"] = spark.createDataFrame([("a, \"b\"\nc",), ("d",), ("d",)], "tag string")
    write_staging(tables, f"{scratch}/staging")
    cli.main(["import", f"{scratch}/staging", f"{scratch}/graph"])
    assert "nodes_tags\t2\t1" in capsys.readouterr().out
    assert {r.tag for r in load_graph(spark, f"{scratch}/graph").node("TAG").collect()} == {"a, \"b\"\nc", "d"}


def test_bundle_command_reads_types_and_order_from_the_headers(spark, scratch, capsys):
    import pytest

    from tunegraph import cli
    from tunegraph.schema import STAGING_ORDER
    from tunegraph.sinks.csv import write_import_bundle
    from tunegraph.sinks.fs import write_small_text
    from tunegraph.sources.csv import BadHeader, read_import_bundle, staging_schema
    from tunegraph.sources.graph import load_graph

    tables = {name: spark.createDataFrame([], staging_schema(name)) for name in STAGING_ORDER}
    tables["nodes_artists"] = spark.createDataFrame([("AR1", None, 7, ' a, "b"\nc '), (None, "x", 8, "no id")], staging_schema("nodes_artists"))
    write_import_bundle(spark, tables, scratch)
    for name, text in [("year-1000", "1999\n2001\n"), ("hdr-sim-s.csv", "weight:FLOAT,:END_ID(song),:START_ID(song)\n"),
                       ("sim-s-777", "0.5,TRB,TRA\n")]:
        write_small_text(spark, f"{scratch}/{name}", text, overwrite=True)
    assert [tuple(r) for r in read_import_bundle(spark, scratch)["rel_similar_songs"].collect()] == [("TRA", "TRB", 0.5)]
    cli.main(["import-bundle", scratch, f"{scratch}-graph"])
    printed = capsys.readouterr().out
    assert "nodes_artists\t1\t1" in printed and "nodes_years\t2\t0" in printed and "rel_similar_songs\t0\t1" in printed
    assert [tuple(r) for r in load_graph(spark, f"{scratch}-graph").node("ARTIST").collect()] == [("AR1", None, 7, ' a, "b"\nc ')]
    write_small_text(spark, f"{scratch}/hdr-perf.csv", ":START_ID(song),:END_ID(artist)\n", overwrite=True)
    with pytest.raises(BadHeader):
        read_import_bundle(spark, scratch)

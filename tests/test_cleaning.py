"""Cleaning rules on small hand-built rows, odd cases included."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tunegraph.functions import is_number_text, normalize_weights, parse_crawl_time
from tunegraph.operators import cleaning
from tunegraph.schema import ANNOTATIONS_SCHEMA, MISMATCH_LOG_SCHEMA, TRACK_RECORDS_SCHEMA

T0 = datetime(2011, 3, 1, tzinfo=timezone.utc)
T1 = datetime(2011, 9, 1, tzinfo=timezone.utc)


def track(path, track_id, song_id, mtime, terms=("rock",), freq=(1.0,), weight=(1.0,), year=1990):
    return (path, track_id, song_id, "AR1", "", 1, "Artist", "Title", 0.5, 200.0, 0.5, -5.0, year,
            "Album", [], list(terms) if terms is not None else None,
            list(freq) if freq is not None else None, list(weight) if weight is not None else None, mtime)


def test_mismatch_lines(spark):
    # Invented log lines: well formed, trailing blanks, truncated, empty, wrong prefixes.
    lines = [
        "ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> A  -  B  !=  C  -  D",
        "ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> A  -  B  !=  C  -  D   ",
        "ERROR: <SOBBBBBBBBBBBBBBBB TR",
        "",
        "ERROR: <TRAAAAAAAAAAAAAAAA SOAAAAAAAAAAAAAAAA> swapped ids",
        "WARN:  <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> other prefix",
        "ERROR: <SOCCCCCCCCCCCCCCCC TRCCCCCCCCCCCCCCCC  missing bracket",
    ]
    log = spark.createDataFrame([(x,) for x in lines], MISMATCH_LOG_SCHEMA)
    rows = [tuple(r) for r in cleaning.parse_mismatch_lines(log).collect()]
    assert rows == [("SOAAAAAAAAAAAAAAAA", "TRAAAAAAAAAAAAAAAA")] * 2


def test_latest_version_quarantine_and_exclusion(spark):
    rows = [
        track("d/a", "TR1", "SO1", T0, year=0),
        track("d/a", "TR1", "SO1", T1, year=1999),  # newer version wins
        track("d/a", "TR1", "SO1", T1, year=1999),  # a repeated read changes nothing
        track("d/b", None, None, T0),  # undecodable
        track("d/c", "TR3", "SO3", T0, terms=("x", "y"), freq=(1.0, 2.0), weight=(1.0,)),  # short weights
        track("d/d", "TR4", "SO4", T0, terms=None, freq=None, weight=None),  # no arrays at all: fine
        track("d/e", "TR5", "SO5", T0),  # excluded by both ids
        track("d/f", "TR6", "SO6", T0),  # a pair matching only the track id keeps it
    ]
    tr = spark.createDataFrame(rows, TRACK_RECORDS_SCHEMA)
    log = spark.createDataFrame(
        [("ERROR: <SO5AAAAAAAAAAAAAAA TR5AAAAAAAAAAAAAAA> x",)], MISMATCH_LOG_SCHEMA)
    tr = tr.withColumn("track_id", F.when(F.col("track_id").isin("TR5", "TR6"),
                                          F.concat("track_id", F.lit("AAAAAAAAAAAAAAA"))).otherwise(F.col("track_id")))
    tr = tr.withColumn("song_id", F.when(F.col("song_id") == "SO5", F.lit("SO5AAAAAAAAAAAAAAA"))
                       .when(F.col("song_id") == "SO6", F.lit("SOXAAAAAAAAAAAAAAA")).otherwise(F.col("song_id")))
    q = {r.path: r.reason for r in cleaning.quarantine_tracks(tr).collect()}
    assert q == {"d/b": "undecodable", "d/c": "array_length"}
    kept = {r.path: r.year for r in cleaning.kept_tracks(tr, log).collect()}
    assert kept == {"d/a": 1999, "d/d": 1990, "d/f": 1990}


def test_document_reasons_and_typing(spark):
    # Invented annotation documents, one per rule.
    docs = [
        ("t/1", "TR1", "a", "s", "2011-09-08 01:41:45.776631", [["TR2", "2.5e-05"]], [["rock", "85"], [None, "15.0"]], T0),
        ("t/2", "", "a", "s", "", [], [], T0),
        ("t/3", "TR3", "a", "s", "2011/09/08 01:41", [["TR2"]], [], T0),
        ("t/4", "TR4", "a", "s", None, None, [["rock", "n/a"]], T0),
        ("t/5", "TR5", "a", "s", "2011-09-08 01:41:45", None, None, T0),
    ]
    df = spark.createDataFrame(docs, ANNOTATIONS_SCHEMA)
    reasons = {r.path: r.reason for r in cleaning.quarantine_documents(df).collect()}
    assert reasons == {"t/2": "no_track", "t/3": "bad_pair", "t/4": "bad_number"}
    current = {r.path: r for r in cleaning.current_documents(df).collect()}
    assert set(current) == {"t/1", "t/5"}
    one = current["t/1"]
    assert one.crawl_time == datetime(2011, 9, 8, 1, 41, 45, 776631)
    assert [tuple(p) for p in one.similars] == [("TR2", 2.5e-05)]
    assert [tuple(p) for p in one.tags] == [("rock", 85.0), (None, 15.0)]
    assert current["t/5"].similars == [] and current["t/5"].tags == []


def test_number_text_and_crawl_time(spark):
    values = ["85", "85.0", "-1", "2.5e-05", ".5", "n/a", " 85", "85 ", "", "1e", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_number_text("v").alias("ok")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False]
    times = spark.createDataFrame([("2011-01-02 03:04:05",), ("2011-01-02 03:04:05.1",), ("2011-01-02",)], "v string")
    parsed = [r.t for r in times.select(parse_crawl_time("v").alias("t")).collect()]
    assert parsed == [datetime(2011, 1, 2, 3, 4, 5), datetime(2011, 1, 2, 3, 4, 5, 100000), None]


def test_normalize_weights_zero_total(spark):
    df = spark.createDataFrame([([1.0, 3.0],), ([0.0, 0.0],), ([],)], "w array<double>")
    got = [r.n for r in df.select(normalize_weights("w").alias("n")).collect()]
    assert got == [[0.25, 0.75], [None, None], []]


def test_csv_line_quotes_where_needed(spark):
    from tunegraph.functions import csv_line

    df = spark.createDataFrame([("a", 'b,"c"', None, 1.5)], "x string, y string, z string, w double")
    assert df.select(csv_line("x", "y", "z", "w").alias("l")).first().l == 'a,"b,""c""",,1.5'


def test_only_files_read_again_are_sorted(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "b"), ("c", 3, "c"), ("c", 3, "c"), (None, 1, "old"), (None, 2, "new")]
    found = cleaning.latest_versions(spark.createDataFrame(rows, "path string, file_mtime int, content string"))
    assert {(r.path, r.content) for r in found.collect()} == {("a", "new"), ("b", "b"), ("c", "c"), (None, "new")} and found.count() == 4
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()

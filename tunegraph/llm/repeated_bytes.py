"""Remove every byte that lies in a 100-byte string seen earlier in the corpus.

Suffixes are ordered by their first 100 bytes only, one digit after another,
most significant first, and a group that can't hold a repetition leaves the
sort.  The digits are hashes, as only equality matters:

1. The first digit of a suffix is its *anchor*, the smallest hash of 32 bytes
   within its window of 100.  Neighbouring suffixes share an anchor, so a whole
   *run* of about 35 suffixes is sorted as one row.
2. The second digit is the text that the run spans.  Of runs that span the same
   text, all but the earliest repeat it.
3. Where the runs of an anchor differ, at the edges of a repetition, the
   earliest of each text are taken apart, and their suffixes are sorted one by
   one, by all 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import numbered, read_table, with_running_totals
from tunegraph.session import cut_lineage

WINDOW, GRAM = 100, 32
ANCHORS = WINDOW - GRAM + 1
#: A run has at most ANCHORS suffixes, so its length fits in so many bits.
LENGTH_BITS = 7
#: Texts are hashed in blocks of so many suffixes, which bounds memory.
BLOCK = (1 << 20) - 256


def _scrambled(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASHES = _scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two strings side by side from their hashes."""
    h = left * np.uint64(0xD6E8FEB86659FD93)
    h += right
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9FB21C651E98DF25)
    return h


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 100 bytes from each place on."""
    h, size = BYTE_HASHES[data], 1
    while size < GRAM:
        h = _joined(h[:-size], h[size:])
        size *= 2
    grams = h
    h = _joined(h[:-size], h[size:])
    rest = WINDOW - 2 * size
    return grams, _joined(h[:-rest], h[rest:])


def find_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run of suffixes with the same anchor: anchor, hash of the text, first suffix, length."""
    grams, windows = window_hashes(data)
    low = np.uint64((1 << 20) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # ties go to the leftmost
    size = 1
    while 2 * size <= ANCHORS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = ANCHORS - size
    at = (np.minimum(least[:-rest], least[rest:]) & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    length = np.diff(np.r_[first, len(at)])
    text = _joined(windows[first], windows[first + length - 1] + length.astype(np.uint64))
    return grams[at[first]], text, first, length


def _blocks(text: pa.Scalar) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text, each with its offset, in which every suffix of WINDOW bytes lies whole once."""
    data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
    for start in range(0, len(data) - WINDOW + 1, BLOCK):
        yield start, data[start : start + BLOCK + WINDOW - 1]


def _columns(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c).view(np.int64) for c in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _runs(texts: DataFrame, place_bits: int) -> DataFrame:
    """``anchor``, ``span`` (hash of the text) and ``run``: text number, first suffix and length in one number."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = []
            for number, text in zip(b["number"].to_pylist(), b["text"], strict=True):
                for start, data in _blocks(text):
                    anchor, span, first, length = find_runs(data)
                    parts.append((anchor, span, (((number << place_bits) + start + first) << LENGTH_BITS) + length))
            yield _columns(parts, ["anchor", "span", "run"])

    return texts.select("number", "text").mapInArrow(emit, "anchor long, span long, run long")


def _suffixes(texts: DataFrame, place_bits: int) -> DataFrame:
    """Every suffix of the runs listed in ``leaders``: two hashes of its 100 bytes, and its place."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = []
            for number, text, runs in zip(b["number"].to_pylist(), b["text"], b["leaders"], strict=True):
                places = _expand(_numbers(runs), place_bits)
                if not len(places):
                    continue
                for start, data in _blocks(text):
                    here = places[(places >= start) & (places < start + BLOCK)] - start
                    if len(here):
                        grams, windows = window_hashes(data)
                        # With half a second hash, 96 bits tell apart the suffixes of any corpus.
                        middle = (grams[here + ANCHORS // 2] >> np.uint64(32)).astype(np.int64)
                        parts.append((windows[here], middle, (number << place_bits) + start + here))
            yield _columns(parts, ["window", "middle", "suffix"])

    return texts.select("doc_id", "number", "text", "leaders").mapInArrow(emit, "window long, middle long, suffix long")


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return np.asarray(values.values) if values.is_valid else np.empty(0, np.int64)


def _expand(runs: np.ndarray, place_bits: int) -> np.ndarray:
    """The places of all suffixes in packed runs."""
    if not len(runs):
        return np.empty(0, np.int64)
    length = runs & ((1 << LENGTH_BITS) - 1)
    first = (runs >> LENGTH_BITS) & ((1 << place_bits) - 1)
    before = np.cumsum(length) - length
    return np.repeat(first - before, length) + np.arange(length.sum())


def _cut(text: bytes, repeated: np.ndarray) -> tuple[int, int, str]:
    """Bytes removed, spans removed, and the digest of what is left."""
    if not len(repeated):
        return 0, 0, hashlib.sha256(text).hexdigest()
    places = np.sort(repeated)
    gaps = np.flatnonzero(np.diff(places) > WINDOW)
    starts, ends = places[np.r_[0, gaps + 1]], places[np.r_[gaps, len(places) - 1]] + WINDOW
    left, at = hashlib.sha256(), 0
    for a, z in zip(starts.tolist(), ends.tolist(), strict=True):
        left.update(text[at:a])
        at = z
    left.update(text[at:])
    return int((ends - starts).sum()), len(starts), left.hexdigest()


def _in_order(docs: DataFrame) -> tuple[DataFrame, int]:
    """``number``, ``doc_id`` and ``text``, numbered in the order of doc_id; and the bits for a place in a text."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.agg(
        F.coalesce(F.max(F.octet_length("text")), F.lit(0)), F.min("doc_id"), F.max("doc_id"),
        F.count("*") == F.count_distinct("doc_id"),
    ).first()
    place_bits = max(1, int(found[0]).bit_length())
    usable = found[3] and (found[1] or 0) >= 0 and (found[2] or 0) < 1 << (63 - LENGTH_BITS - place_bits)
    if usable:
        return texts.withColumn("number", F.col("doc_id").cast("long")), place_bits
    rows = numbered(texts)
    order = with_running_totals(rows.select("row_id", "row.doc_id"), ["doc_id", "row_id"], {})
    return rows.join(order.select("row_id", F.col("row_index").alias("number")), "row_id").select(
        F.col("number").cast("long"), "row.*"
    ), place_bits


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """What is left of every text without the bytes of 100-byte strings that start earlier.

    Earlier means in a row of smaller ``doc_id``, or before in the same text;
    null ids come first, and rows that share an id follow each other in any
    one order.  A null text counts as empty, and texts under 100 bytes stay
    whole.  Strings are judged on the input, not on what is left of it.
    Returns a row per document; an empty table gives none.
    """
    texts, place_bits = _in_order(docs)
    runs = _runs(texts, place_bits)
    shared = cut_lineage(  # written, so that both sides of the next join are dealt out anew and hot anchors can be split
        runs.groupBy("anchor")
        .agg(F.min("run").alias("first"), F.max("run").alias("last"), F.min("span").alias("a"), F.max("span").alias("z"))
        .where("first != last").select("anchor", "first", (F.col("a") != F.col("z")).alias("is_mixed"))
    )
    marked = cut_lineage(
        runs.join(shared, "anchor").where("is_mixed OR run != first").select("anchor", "span", "run", "is_mixed")
    )
    leaders = marked.where("is_mixed").groupBy("anchor", "span").agg(F.min("run").alias("run"))
    lists = cut_lineage(
        marked.select("run", F.lit(False).alias("leads")).unionByName(leaders.select("run", F.lit(True).alias("leads")))
        .groupBy(F.shiftright("run", place_bits + LENGTH_BITS).alias("number"))
        .agg(*(F.collect_list(F.when(F.col("leads") == leads, F.col("run"))).alias(name)
               for name, leads in (("marked", False), ("leaders", True))))
    )
    # Both uses read the same columns of the texts, so that they are shuffled once.
    found = texts.select("doc_id", "number", "text").join(lists, "number", "left")
    firsts = (
        _suffixes(found, place_bits)
        .groupBy("window", "middle").agg(F.min("suffix").alias("suffix"))
        .groupBy(F.shiftright("suffix", place_bits).alias("number"))
        .agg(F.collect_list(F.col("suffix").bitwiseAND((1 << place_bits) - 1)).alias("firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, *lists in zip(b["text"], b["marked"], b["leaders"], b["firsts"], strict=True):
                marked, leaders, firsts = map(_numbers, lists)
                repeated = _expand(np.setdiff1d(marked, leaders), place_bits)
                again = np.setdiff1d(_expand(leaders, place_bits), firsts)
                whole = text.as_py() or b""
                rows.append((len(whole), *_cut(whole, np.r_[repeated, again])))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return found.join(firsts, "number", "left").select("doc_id", "text", "marked", "leaders", "firsts").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that occur before."""
    return cut_repeated_bytes(read_table(spark, data_dir, "documents"))

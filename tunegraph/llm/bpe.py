"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens from its own start, which may lie inside a pre-token of the text.
Two splits of the same characters agree from the first boundary they share, so
neighbouring chunks are joined at such a boundary in their overlap.  Merges
never cross pre-tokens, hence the joined ids are those of the whole text.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tunegraph.llm.tables import in_slices, numbered, read_table
from tunegraph.session import cut_lineage

#: Splits a text into pre-tokens; belongs to the 50k rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 1_024


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def joints(overlap: str, split: regex.Pattern) -> list[int]:
    """Boundaries in an overlap where chunks may be joined.

    The last one is left out, as the characters behind the overlap could move
    it, and so are those after white space, whose split looks at what follows.
    """
    ends = [m.end() for m in split.finditer(overlap)][:-1]
    return [e for e in ends if not overlap[e - 1].isspace()]


def encode_chunk(
    text: str, first: bool, last: bool, encoding: tiktoken.Encoding, split: regex.Pattern,
    size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
) -> tuple[bytes, list[int], list[int], int]:
    """Ids from the chunk's start to its joint with the next chunk.

    Also returns where the chunk before may join, how many ids lie before each
    of these places, and the joint in the next chunk: 0 for the last chunk, -1
    if the splits don't meet within the overlap.
    """
    starts = [] if first else joints(text[:overlap], split)
    next_start, end = 0, len(text)
    if not last:
        behind = starts[-1] if starts else 0
        own = {m.end() for m in split.finditer(text, behind) if m.end() >= size}
        next_start = next((j for j in joints(text[size:], split) if size + j in own), -1)
        end = size + max(next_start, 0)
    ids: list[int] = []
    offsets = []
    for a, b in itertools.pairwise([0, *starts]):
        ids += encoding.encode_ordinary(text[a:b])
        offsets.append(len(ids))
    ids += encoding.encode_ordinary(text[starts[-1] if starts else 0 : end])
    return _packed(ids), starts, offsets, next_start


def _encode_whole(texts: DataFrame, ranks: Broadcast, pattern: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for b in in_slices(batches):
            ids = [_packed(encoding.encode_ordinary(t.as_py() or "")) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(ids, pa.binary())], ["row", "ids"])

    return texts.select("row", "text").mapInArrow(encode, _with_ids(texts))


def _with_ids(texts: DataFrame) -> StructType:
    return StructType([texts.schema["row"], StructField("ids", BinaryType())])


def _encode_chunks(pieces: DataFrame, ranks: Broadcast, pattern: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, split = _encoding(ranks.value, pattern), regex.compile(pattern)
        for b in batches:
            parts = [
                encode_chunk(text.as_py(), chunk == 0, chunk == chunks - 1, encoding, split)
                for text, chunk, chunks in zip(b["piece"], b["chunk"].to_pylist(), b["chunks"].to_pylist(), strict=True)
            ]
            kinds = {"ids": pa.binary(), "starts": pa.list_(pa.int32()), "offsets": pa.list_(pa.int32()),
                     "next_start": pa.int32()}
            found = [pa.array([p[i] for p in parts], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([b["row_id"], b["chunk"], *found], ["row_id", "chunk", *kinds])

    return pieces.mapInArrow(
        encode, "row_id long, chunk int, ids binary, starts array<int>, offsets array<int>, next_start int"
    )


def _encode_long(texts: DataFrame, ranks: Broadcast, pattern: str) -> DataFrame:
    rows = numbered(texts)
    n_chars = F.char_length("row.text")
    pieces = (
        rows.select("row_id", "row.text", F.ceil((n_chars - OVERLAP_CHARS) / CHUNK_CHARS).cast("int").alias("chunks"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
        .select("row_id", "chunk", "chunks", F.substring(
            "text", F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("piece"))
        .repartition("row_id", "chunk")  # so that the chunks of one text are encoded side by side
    )
    before_joint = F.expr("try_element_at(offsets, nullif(int(array_position(starts, start)), 0))")
    joined = cut_lineage(
        _encode_chunks(pieces, ranks, pattern)
        .withColumn("start", F.expr("lag(next_start) OVER (PARTITION BY row_id ORDER BY chunk)"))
        .withColumn("skip", F.when(F.col("chunk") == 0, 0).otherwise(before_joint))
        .groupBy("row_id").agg(
            F.expr("listagg(substring(ids, 4 * skip + 1)) WITHIN GROUP (ORDER BY chunk)").alias("ids"),
            F.bool_or(F.col("skip").isNull()).alias("apart"),
        )
    )
    known = rows.join(joined, "row_id").select("row.row", "row.text", "ids", "apart")
    return known.where("NOT apart").select("row", "ids").unionByName(
        _encode_whole(known.where("apart"), ranks, pattern)
    )


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every ``text``: ``row`` (all other columns) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, as many bytes as the
    text at most in practice; special tokens are not looked for.  A null or
    empty text has no ids.  Repeated rows stay apart.  A text in which two
    splits don't meet within an overlap, say one word of many thousand letters,
    is encoded in one piece.  An empty table gives no rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    texts = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    is_long = F.coalesce(F.char_length("text") > CHUNK_CHARS + OVERLAP_CHARS, F.lit(False))
    return _encode_whole(texts.where(~is_long), ranks, pattern).unionByName(
        _encode_long(texts.where(is_long), ranks, pattern)
    )


def decode_ids(encoded: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids`` put together.

    They are bytes and not text: a cut in the ids may fall inside a character.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for b in in_slices(batches):
            decoded = [encoding.decode_bytes(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in b["ids"]]
            yield pa.RecordBatch.from_arrays(
                [b["row"], b["ids"], pa.array(decoded, pa.binary())], ["row", "ids", "decoded"]
            )

    schema = StructType([encoded.schema["row"], encoded.schema["ids"], StructField("decoded", BinaryType())])
    return encoded.select("row", "ids").mapInArrow(decode, schema)


def read_rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The 50k rank file of ``tokenizer_dir``, by default of the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    ranks = read_rank_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Quality rules for whole documents, among them a limit on repeated passages.

A suffix array over the words of a document puts equal beginnings side by side.
The longest common prefix of neighbours tells, for every word, how long the
longest passage is that starts there and occurs again; the union of these
spans is the repeated part of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tunegraph.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Per cent of the words that may lie in 3-word windows that occur again.
MAX_REPEAT_WORDS = 50
#: Passages of fewer words are everyday phrases and don't count as repeated.
MIN_PASSAGE = 8
MAX_COVERED = 0.3
MAX_PASSAGE = 100
#: Documents are taken together up to so many words, to keep arrays large and memory bounded.
GROUP_WORDS = 500_000


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each one's group begins."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for k = 0, 1, ... ranks by their first 2**k words.

    ``words`` numbers the words so that documents have none in common;
    ``ends`` has the end of each word's document.  Prefix doubling sorts only
    the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(words[order])
    ranks, step = [rank], 1
    sizes = np.bincount(rank, minlength=n)
    tied = order[sizes[rank[order]] > 1]
    while len(tied):
        ahead = tied + step
        inside = ahead < ends[tied]
        follow = np.where(inside, rank[np.where(inside, ahead, 0)] + 1, 0)
        keys = rank[tied] * (n + 1) + follow
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        old, sub = rank[tied], _group_starts(keys)
        fresh = old + sub - _group_starts(old)
        order[old + np.arange(len(tied)) - _group_starts(old)] = tied
        rank = rank.copy()
        rank[tied] = fresh
        ranks.append(rank)
        step *= 2
        tied = tied[np.bincount(fresh, minlength=n)[fresh] > 1]
    return order, ranks


def repeated_prefixes(order: np.ndarray, ranks: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs elsewhere."""
    n = len(order)
    longest = np.zeros(n + 1, np.int64)
    a, b = order[:-1], order[1:]
    alike = ranks[0][a] == ranks[0][b]
    a, b = a[alike], b[alike]
    common = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < ends[a]) & (y < ends[b])
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        common += np.where(inside & (ranks[k][x] == ranks[k][y]), 1 << k, 0)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[:n]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def repetition(texts: list[list[bytes]]) -> np.ndarray:
    """Per text: words in repeated 3-word windows, words in repeated passages, longest repeat."""
    sizes = np.array([len(t) for t in texts])
    n = int(sizes.sum())
    result = np.zeros((len(texts), 3), np.int64)
    if not n:
        return result
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)[doc]
    order, ranks = suffix_array(doc * len(numbers) + words, ends)
    longest = repeated_prefixes(order, ranks, ends)
    for column, least, length in ((0, 3, np.full(n, 3)), (1, MIN_PASSAGE, longest)):
        starts = np.flatnonzero(longest >= least)
        result[:, column] = np.bincount(doc[_covered(starts, length[starts], n)], minlength=len(texts))
    np.maximum.at(result[:, 2], doc, longest)
    return result


def _measure(texts: list[str | None]) -> dict[str, list | np.ndarray]:
    texts = [t or "" for t in texts]
    words = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
    spaces = [sum(map(t.count, " \t\n\v\f\r")) for t in texts]
    lines = [[x for x in t.encode().split(b"\n") if x.strip()] for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    found = repetition(words)
    failed = (n_words < MIN_WORDS) | (100 * found[:, 0] > MAX_REPEAT_WORDS * n_words)
    covered = found[:, 1] / np.maximum(n_words, 1)
    return {
        "n_words": n_words,
        "word_chars": [len(t) - s for t, s in zip(texts, spaces, strict=True)],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": found[:, 0],
        "base_failed": failed,
        "kept": ~failed & (covered <= MAX_COVERED) & (found[:, 2] <= MAX_PASSAGE),
        "covered_fraction": covered,
        "longest_repeat": found[:, 2],
    }


def _groups(texts: pa.Array) -> Iterator[slice]:
    """Slices of neighbouring texts with about GROUP_WORDS words each, at least one text."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t.as_py() or "") // 6
        if size >= GROUP_WORDS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def judge_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and verdict for every row of ``docs``, by its whole ``text``.

    Words are runs of characters other than ASCII white space; a null text has
    none.  ``base_failed`` texts have under 50 words, or more than half of
    their words in 3-word windows that occur again.  The others are ``kept`` if
    repeated passages of 8 words or more cover 30 per cent of the words at most
    and the longest has no more than 100 words.  Repeated rows and null keys
    are judged row by row; an empty table gives no rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch["text"]):
                found = _measure(batch["text"][part].to_pylist())
                yield pa.RecordBatch.from_arrays([batch[key][part], *map(pa.array, found.values())], [key, *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select(key, "text").mapInArrow(
        judge,
        f"{key} {docs.schema[key].dataType.simpleString()}, {counts}, "
        "base_failed boolean, kept boolean, covered_fraction double, longest_repeat long",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    return judge_texts(read_table(spark, data_dir, "documents"))

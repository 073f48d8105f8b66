"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton finds every vocabulary entry in a word, in order of
its end.  The best segmentation up to each character is carried as a score and
a number of pieces; no backtracking and no token strings are needed.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tunegraph.llm.tables import read_table

SPACE = "▁"
#: An unknown character scores this much below the worst entry.
UNKNOWN_PENALTY = 10.0
#: Counts of so many different words are remembered per task.
REMEMBERED_WORDS = 500_000


def read_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model file; the unknown piece comes first."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [model.unk_id(), *(i for i in range(model.get_piece_size()) if i != model.unk_id())]
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in ids)


class PieceCounter:
    """Piece counts under a unigram vocabulary, equal to those of the ``tokenizers`` library.

    Its rules: a text gets a leading blank unless it has one, and each blank
    starts a new word.  Of equally good segmentations up to a character, the
    one with the longest last piece wins.  A character that is no entry counts
    as unknown, and neighbouring unknown characters of a word as one piece.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self._entries = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self._entries.add_word(piece, (len(piece), score))
        self._entries.make_automaton()
        self._known = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._words: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        words = text.removeprefix(SPACE).split(SPACE)
        return sum(n * self._count_word(word) for word, n in Counter(words).items())

    def _count_word(self, word: str) -> int:
        pieces = self._words.get(word)
        if pieces is None:
            if len(self._words) >= REMEMBERED_WORDS:
                self._words.clear()
            pieces = self._words[word] = self._best_pieces(SPACE + word)
        return pieces

    def _best_pieces(self, word: str) -> int:
        # Up to each character: best score, its pieces, and whether the last one is unknown.
        score, pieces, unknown = [0.0], [0], [False]
        matches = iter(self._entries.iter(word))
        end, entry = next(matches, (len(word), None))
        for i, char in enumerate(word):
            best = None
            while end == i:  # the longest entry comes first, so a tie leaves it in place
                length, value = entry
                start = i + 1 - length
                total = value + score[start]
                if best is None or total > best:
                    best, n, is_unknown = total, pieces[start] + 1, False
                end, entry = next(matches, (len(word), None))
            if char not in self._known and (best is None or self._unknown + score[i] > best):
                best, n, is_unknown = self._unknown + score[i], pieces[i] + (not unknown[i]), True
            score.append(best)
            pieces.append(n)
            unknown.append(is_unknown)
        return pieces[-1]


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_pieces(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], key: str = "doc_id") -> DataFrame:
    """``n_pieces`` for every row of ``docs``, by its whole ``text``.

    Null and empty texts have none.  Repeated rows and null keys are counted
    row by row; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for b in batches:
            counts = [counter.count(t.as_py() or "") for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b[key], pa.array(counts, pa.int64())], [key, "n_pieces"])

    return docs.select(key, "text").mapInArrow(
        count, f"{key} {docs.schema[key].dataType.simpleString()}, n_pieces long"
    )


def count_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram pieces of every document, under the 32k vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read_table(spark, data_dir, "documents"), read_vocabulary(path))

"""A text quality classifier learned from overlapping heuristics, without labels."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import WORD, drop_rows, first_rows, read_table, with_row_id

GOOD, BAD, ABSTAIN = 1, 0, 2
#: Word shapes are hashed into so many weights; one more is for words equal to the one before.
DIMENSIONS = 1 << 16
AGAIN = DIMENSIONS
#: The scorer is fitted on at most so many documents, the first by a hash of their ids.
SAMPLE_DOCUMENTS = 10_000
PASSES = 20
#: Longer words count as several: without white space, a text is one word.
LONGEST_WORD = 40
#: Documents below this probability of being good are rejected.
THRESHOLD = 0.5
#: Words whose weight a Python worker remembers; it starts afresh when full.
KNOWN_WORDS = 500_000


def heuristic_votes(text: Column) -> Column:
    """What each heuristic says of a text: :data:`GOOD`, :data:`BAD` or :data:`ABSTAIN`."""

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def vote(value: Column, good: float | None, bad: float) -> Column:
        said = F.when(value > bad, BAD)
        return (said.when(value < good, GOOD) if good is not None else said).otherwise(ABSTAIN)

    words = F.greatest(count(WORD), F.lit(1))
    return F.array(
        vote(count(r"[#*$%&|<>]") / words, 0.05, 0.3),  # symbols
        vote(count(r"\p{Lu}{2,}") / words, 0.1, 0.5),  # capitals
        vote(count(r"([^\p{L}\p{N}\s])\1") / words, 0.05, 0.3),  # doubled marks
        vote(count(r"(?<=\s)[^\p{L}\p{N}\s]+(?=\s)") / words, None, 0.2),  # marks in place of words
        vote(count(r"(?<!\S)(\S++)(?=\s+\1(?!\S))") / words, 0.05, 0.2),  # a word said again and again
        vote(-count(r"\p{Ll}[.?!](\s|$)") / words, -0.02, -0.001),  # no sentence ends
    )


def label_posteriors(votes: Mapping[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability that texts with these votes are good, from how often each pattern occurs.

    Expectation-maximisation alternates between the texts' probable labels and
    each heuristic's habits: how often it says what of good and of bad texts.
    It starts from the majority's opinion.
    """
    good = {v: (1 + v.count(GOOD)) / (2 + v.count(GOOD) + v.count(BAD)) for v in votes}
    heuristics = range(len(next(iter(votes), ())))
    for _ in range(rounds):
        habits = []
        for label in (BAD, GOOD):
            weight = {v: n * (good[v] if label == GOOD else 1 - good[v]) for v, n in votes.items()}
            total = sum(weight.values())
            said = [[sum(w for v, w in weight.items() if v[j] == x) + 0.5 for x in range(3)] for j in heuristics]
            habits.append((math.log(total + 0.5), [[math.log(s / (total + 1.5)) for s in each] for each in said]))
        for v in votes:
            bad, fine = (prior + sum(each[j][v[j]] for j in heuristics) for prior, each in habits)
            good[v] = 1 / (1 + math.exp(max(-50.0, min(50.0, bad - fine))))
    return good


_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: ("A" if m[0][-1].isupper() else "a")), (re.compile(r"\d+"), "0"))


def word_shape(word: str) -> int:
    """The hashed shape of a word: runs of letters and digits shrink, marks stay."""
    for pattern, short in _SHAPES:
        word = pattern.sub(short, word)
    return crc32(word.encode()) % DIMENSIONS


def word_list(text: str) -> list[str]:
    """The words of a text, long ones in pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[at : at + LONGEST_WORD] for word in words for at in range(0, len(word), LONGEST_WORD)]


class QualityModel:
    """A linear scorer of word shapes and repeats: their mean weight over a text's words, as log-odds."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.known: dict[str, float] = {}

    def score(self, text: str) -> float:
        """The probability that a text is good; 0 if it has no words."""
        words = word_list(text)
        if not words:
            return 0.0
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = float(self.weights[word_shape(word)])
        total = math.fsum(map(self.known.__getitem__, words))
        total += float(self.weights[AGAIN]) * sum(map(eq, words, words[1:]))
        return 1 / (1 + math.exp(max(-50.0, min(50.0, -self.bias - total / len(words)))))


def fit(documents: Sequence[tuple[str, float]], passes: int = PASSES) -> QualityModel:
    """Fit a scorer to texts and their probable labels by logistic gradient steps."""
    weights, squares, bias = np.zeros(DIMENSIONS + 1), np.full(DIMENSIONS + 1, 1e-4), 0.0
    known: dict[str, int] = {}
    bags = []
    for text, label in documents:
        words = word_list(text)
        for word in set(words).difference(known):
            known[word] = word_shape(word)
        if words:
            again = [AGAIN] * sum(map(eq, words, words[1:]))
            shapes, counts = np.unique([known[w] for w in words] + again, return_counts=True)
            bags.append((shapes, counts / len(words), label))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(bags)):
            shapes, share, label = bags[i]
            slope = 1 / (1 + math.exp(max(-50.0, min(50.0, -bias - float(weights[shapes] @ share))))) - label
            step = slope * share
            squares[shapes] += step * step
            weights[shapes] -= 0.5 * step / np.sqrt(squares[shapes])
            bias -= 0.01 * slope
    return QualityModel(weights, bias)


def learn_quality(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from all documents' votes, then fit the scorer on up to ``most`` of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    voted = docs.where(F.rlike(text, F.lit(WORD))).select("doc_id", "text", heuristic_votes(text).alias("votes"))
    posteriors = label_posteriors({tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()})
    sample = first_rows(docs.where(F.rlike(text, F.lit(WORD))).select("doc_id", "text"), F.xxhash64("doc_id", "text"), most)
    rows = sample.select("text", heuristic_votes(F.col("text")).alias("votes")).toLocalIterator()
    return fit([(r["text"], posteriors[tuple(r["votes"])]) for r in rows])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``row_id`` (see :func:`paddock.llm.rows.with_row_id`), ``doc_id``, ``quality`` and ``kept`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts score 0 and are rejected; repeated rows are scored one by
    one; an empty table gives an empty result.
    """
    weights, bias = model.weights.astype(np.float32), model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityModel(weights, bias)
        for batch in batches:
            scores = pa.array([scorer.score(text.as_py() or "") for text in batch.column(2)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["row_id", "doc_id", "quality"])

    numbered, row_id = with_row_id(docs)
    scored = numbered.select(F.col(row_id).alias("row_id"), "doc_id", "text").mapInArrow(
        score, "row_id long, doc_id long, quality double"
    )
    return scored.withColumn("kept", F.col("quality") >= THRESHOLD)


def keep_well_written(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a classifier learned from them rejects."""
    return drop_rows(docs, score_quality(docs, learn_quality(docs)).where(~F.col("kept")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents of ``root``, by a classifier learned from them."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, learn_quality(docs)).drop("row_id")

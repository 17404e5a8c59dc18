"""Toxicity of whole texts and of their sentences, learned from labelled documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import read_table

#: The model is fitted on at most so many labelled documents, the first by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000
PASSES = 30
#: Documents that score at least this are called toxic.
THRESHOLD = 0.3
#: How surely a word or beginning must lean to toxic documents to count, as a log-likelihood ratio.
LEAST_EVIDENCE = 8.0
#: The score of a sentence whose evidence has weight 0, as log-odds.
BIAS = -4.0
#: Words whose features a Python worker remembers; it starts afresh when full.
KNOWN_WORDS = 500_000
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
#: Marks around and inside a word don't hide it.
_NO_LETTER = re.compile(r"[\W\d_]+")


def word_features(word: str) -> tuple[str, ...]:
    """A lower-case word's letters, and the first four to six of a longer word, marked by a hyphen."""
    letters = _NO_LETTER.sub("", word)
    return (letters, *(letters[:n] + "-" for n in (4, 5, 6) if len(letters) > n)) if letters else ()


def sentences(text: str) -> list[str]:
    """The sentences of a text, as they stand."""
    return [s for s in SENTENCE_END.split(text) if s.strip()]


class ToxicityModel:
    """Logistic scores of sentences; a text is toxic if any of its sentences is (noisy-or).

    A sentence without any of the learned words and beginnings is clean.
    """

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights
        self.known: dict[str, tuple[str, ...]] = {}

    def evidence(self, text: str) -> set[str]:
        """The learned features of a text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = set(text.lower().split())
        for word in words.difference(self.known):
            self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
        return {f for word in words for f in self.known[word]}

    def sentence_scores(self, text: str) -> list[tuple[str, float]]:
        """The sentences with evidence, each with the probability that it is toxic."""
        if not self.evidence(text):
            return []
        found = [(s, self.evidence(s)) for s in sentences(text)]
        return [(s, _logistic(BIAS + sum(self.weights[f] for f in sorted(e)))) for s, e in found if e]

    def score(self, text: str) -> float:
        """The probability that some sentence of the text is toxic."""
        return _any(p for _, p in self.sentence_scores(text))


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _any(probabilities: Iterable[float]) -> float:
    return 1 - math.prod(1 - p for p in probabilities)


def telling_features(documents: Sequence[tuple[str, int]]) -> set[str]:
    """Words and beginnings found mostly in toxic documents, and more often than by chance."""

    def counts(label: int, wanted: Callable[[str], bool]) -> Counter[str]:
        known: dict[str, tuple[str, ...]] = {}
        found: Counter[str] = Counter()
        for text in (text for text, its in documents if its == label):
            words = set(text.lower().split())
            for word in words.difference(known):
                known[word] = tuple(filter(wanted, word_features(word)))
            found.update({f for word in words for f in known[word]})
        return found

    toxic = {f: n for f, n in counts(1, bool).items() if n > 2}
    clean = counts(0, toxic.__contains__)
    share = sum(label for _, label in documents) / max(1, len(documents))
    found = set()
    for feature, n in toxic.items():
        seen = n + clean[feature]
        if share < 1 and n > max(clean[feature], seen * share):
            ratio = n * math.log(n / (seen * share))
            ratio += clean[feature] * math.log(clean[feature] / (seen * (1 - share))) if clean[feature] else 0
            if ratio >= LEAST_EVIDENCE:
                found.add(feature)
    return found


def fit(documents: Sequence[tuple[str, int]], passes: int = PASSES) -> ToxicityModel:
    """Fit a model to whole texts and their labels, by gradient steps on one text after the other.

    No sentence is labelled. The noisy-or hands most of a toxic text's gradient
    to the sentences that already look worst, while all sentences of a clean
    text must be clean.
    """
    model = ToxicityModel(dict.fromkeys(sorted(telling_features(documents)), 0.0))
    weights, squares = model.weights, dict.fromkeys(model.weights, 1e-2)
    bags = []
    for text, label in documents:
        if model.evidence(text):
            bags.append(([sorted(e) for e in map(model.evidence, sentences(text)) if e], label))
    order = random.Random(7)
    for _ in range(passes):
        order.shuffle(bags)
        for bag, label in bags:
            scores = [_logistic(BIAS + sum(weights[f] for f in found)) for found in bag]
            clean = 1 - _any(scores)
            for found, p in zip(bag, scores):
                # The loss's slope along the sentence's log-odds.
                slope = -p * clean / max(1 - clean, 1e-9) if label else p
                for f in found:
                    squares[f] += slope * slope
                    weights[f] -= 0.5 * slope / math.sqrt(squares[f])
    return model


def training_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``most`` labelled documents."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents; without toxic ones, all texts score 0."""
    rows = sorted(training_sample(docs, labels, most).toLocalIterator(), key=lambda r: r["doc_id"])
    return fit([(r["text"] or "", r["toxic"]) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the worst sentence of every document.

    Only the text counts for the score. ``worst_sentence`` and
    ``worst_sentence_score`` say where the text offends most; they are null
    where nothing in it does, as in null and empty texts, which score 0.
    Repeated rows are scored one by one; other columns are ignored; an empty
    table gives an empty result.
    """
    weights = dict(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(weights)
        for batch in batches:
            each = [known.sentence_scores(text.as_py() or "") for text in batch.column(1)]
            worst = [max(found, key=lambda x: x[1], default=(None, None)) for found in each]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([_any(p for _, p in found) for found in each], pa.float64()),
                    pa.array([s for s, _ in worst], pa.string()),
                    pa.array([p for _, p in worst], pa.float64()),
                ],
                ["doc_id", "score", "worst_sentence", "worst_sentence_score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, worst_sentence string, worst_sentence_score double"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents of ``root``; a quarter of the ids is never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "worst_sentence",
        "worst_sentence_score",
    )

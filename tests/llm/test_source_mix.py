"""Source mixes against targets worked out by repeated sharing."""

import re
from collections import defaultdict

import pytest

from paddock.llm.rows import read_table
from paddock.llm.source_mix import SCHEDULES, document_mix, mix_sources, total_weight, training_order

SCHEMA = "doc_id long, text string, source string, row_id string, taken string"


def shared_targets(sizes: dict) -> dict:
    """Share all words by weight, cap at three times the size, and share the excess again until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    targets, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0.0, targets[s] - 3 * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= 3 * sizes[s]:
                targets[s] = 3.0 * sizes[s]
                open_.discard(s)
    return targets


def check(rows, docs):
    words = sorted((d.doc_id or 0, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs)
    assert sorted((r["doc_id"] or 0, r["size"]) for r in rows) == words
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for source, target in shared_targets(sizes).items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_takes_the_target_of_each_source(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    rows = document_mix(spark, root).collect()
    check(rows, read_table(spark, root, "documents").collect())
    moments = [r.position for r in rows if r.position is not None]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1


def test_excess_of_small_sources_goes_to_the_others(spark):
    rows = [(i, "w " * n, s, "x", "y") for i, (n, s) in enumerate([(100, "a"), (1, "b"), (2, "c"), (50, None), (3, "é")])]
    docs = spark.createDataFrame([*rows, rows[0], (9, None, "a", "", ""), (None, "", None, "", "")], SCHEMA)
    mix = mix_sources(docs)
    check(mix.collect(), docs.collect())
    ordered = training_order(docs, mix)
    assert ordered.columns == docs.columns
    assert ordered.count() == sum(len(r.moments) for r in mix.collect())


def test_reruns_agree_whatever_the_partitions(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    first = sorted(tuple(r) for r in mix_sources(docs).select("doc_id", "taken").collect())
    assert first == sorted(tuple(r) for r in mix_sources(docs.repartition(5)).select("doc_id", "taken").collect())


def test_light_sources_come_early(spark):
    assert [total_weight(s) for s in SCHEDULES] == [1.0, 2.0, 3.0]
    rows = [(i, "w " * 10, "abc"[i % 3], "", "") for i in range(3_000)]
    found = defaultdict(list)
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        found[r.source] += r.moments
    mean = {s: sum(m) / len(m) for s, m in found.items()}
    assert mean["a"] < 0.45 < mean["b"] < 0.52 < mean["c"]


def test_an_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0

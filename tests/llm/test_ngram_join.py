"""Groups of similar texts against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from paddock.llm import ngram_join
from paddock.llm.components import connected_components
from paddock.llm.ngram_join import document_groups, keep_one_of_each, similar_groups
from paddock.llm.rows import read_table

SCHEMA = "doc_id long, text string, node string, component_id string"


def all_pairs(rows, words, percent):
    """Rows of (doc_id, set size, component_id), from the sets of all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and 100 * shared >= percent * (len(a) + len(sets[j]) - shared) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return Counter((r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    rows = [(r.doc_id, r.text) for r in read_table(spark, root, "documents").collect()]
    found = Counter(map(tuple, document_groups(spark, root).select("doc_id", "n_shingles", "component_id").collect()))
    assert found == all_pairs(rows, 3, 90)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_a_large_group_of_near_copies_and_shared_passages(spark, words, percent):
    """Made-up copies with ever more changes: chains of links, and many texts just too different."""
    rng = random.Random(words)
    word = lambda: f"w{rng.randrange(10_000)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(40)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(i % 12):
            copy[rng.randrange(len(copy))] = word()
        texts += [copy, passage + [word() for _ in range(i % 30)]]
    rows = [(i, " ".join(t), "", "") for i, t in enumerate(texts)]
    rows += [(1_000, None, "", ""), (1_001, "", "", ""), (None, rows[0][1].upper(), "", ""), rows[5], rows[5], (1_002, "one", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = similar_groups(docs, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    expected = all_pairs([r[:2] for r in rows], words, percent)
    assert Counter(map(tuple, found)) == expected
    kept = keep_one_of_each(docs, words, percent)
    assert kept.columns == docs.columns
    assert kept.count() == len({c for _, n, c in expected if n}) + 2


def sentence_texts(count, rng):
    """Made-up texts of ten sentences from a pool of fifty, some copied with a word added.

    All sentences begin and end alike, so n-grams across their borders are as common as those inside.
    """
    pool = ["and so " + " ".join(f"s{i}w{rng.randrange(100)}" for _ in range(12)) + " that day" for i in range(50)]
    texts = []
    for i in range(count):
        chosen = list(rng.choice(texts)) if texts and i % 4 == 0 else rng.sample(pool, 10)
        if i % 8 == 0:
            chosen[rng.randrange(10)] += " more"
        texts.append(chosen)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("percent", [90, 95])
def test_texts_from_the_same_sentences(spark, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "CROWD", 8)
    rows = [(i, text) for i, text in enumerate(sentence_texts(500, random.Random(3)))]
    rows += [(1_000 + i, " ".join(text.split()[:14])) for i, text in rows[:100]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_groups(docs, 3, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == all_pairs(rows, 3, percent)


def test_an_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}

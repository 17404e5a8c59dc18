"""Groups of near fingerprints against all pairs."""

import numpy as np
import pytest
import xxhash

from paddock.llm import fuzzy_simhash
from paddock.llm.fuzzy_simhash import document_fingerprints, fingerprint_groups, index_keys, near_links, nearby_codewords
from paddock.llm.rows import read_table


def plain_fingerprint(text, words):
    found = (text or "").encode().lower().split()
    size = min(words, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + size]), seed=42) for i in range(len(found) - size + 1)] if size else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs(prints):
    """The smallest place reachable from each by links of two bits or fewer."""
    a = np.array(prints, np.uint64)
    group = np.arange(len(a))
    linked = [np.flatnonzero(np.bitwise_count(a ^ x) <= 2) for x in a]
    while True:
        lower = np.array([group[near].min() for near in linked])
        if (lower == group).all():
            return group.tolist()
        group = lower


def test_nearby_codewords():
    values = np.random.default_rng(2).integers(0, 1 << 23, 200)
    words = np.array([m << 11 | fuzzy_simhash._remainder(m << 11) for m in range(1 << 12)])
    for value, near in zip(values, nearby_codewords(values)):
        away = np.bitwise_count(words ^ value)
        assert sorted(near[near >= 0]) == np.flatnonzero(away <= 4).tolist() and away[near[0]] == away.min() <= 3


def test_every_pair_of_near_fingerprints_shares_a_key():
    rng = np.random.default_rng(4)
    a = rng.integers(-(2**63), 2**63, 64 * 64)
    i, j = np.divmod(np.arange(64 * 64, dtype=np.uint64), np.uint64(64))
    b = a ^ (np.uint64(1) << i | np.uint64(1) << j).view(np.int64)
    stored, searched = index_keys(a)[0], index_keys(b)[1]
    assert (stored[:, :, None] == searched[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("crowd", [64, 1])
def test_crowded_keys_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(fuzzy_simhash, "CROWD", crowd)
    rng = np.random.default_rng(6)
    prints = [int(x) for x in rng.integers(0, 2**64, 5, np.uint64)]
    for _ in range(400):  # families of steps of one to three bits
        bits = rng.choice(64, rng.integers(1, 4), replace=False)
        prints.append(prints[rng.integers(len(prints))] ^ sum(1 << int(b) for b in bits))
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    place = {x: i for i, x in enumerate(signed)}
    links = near_links(spark.createDataFrame([(x,) for x in signed], "node long")).collect()
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            group[place[a]] = group[place[b]] = min(group[place[a]], group[place[b]])
    assert group == all_pairs(prints)
    assert all(bin((a ^ b) % 2**64).count("1") <= 2 for a, b in links)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    rows = sorted((r.doc_id, r.text) for r in read_table(spark, root, "documents").select("doc_id", "text").collect())
    prints = [plain_fingerprint(text, 3) for _, text in rows]
    expected = [(i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, all_pairs(prints))]
    assert sorted(map(tuple, document_fingerprints(spark, root).collect())) == sorted(expected)


def test_odd_rows(spark):
    long = " ".join(f"word{i % 977}" for i in range(100_000))
    rows = [(3, "A b"), (2, "a  B\n"), (None, "a b"), (9, None), (8, ""), (7, " \t"), (5, long), (5, long), (4, long + " end"), (None, "é É")]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, node int, component_id string, key string")
    expected = [2, 2, 2, 7, 7, 7, 4, 4, 4, None]
    found = {(r.doc_id, r.fingerprint): r.component_id for r in fingerprint_groups(docs).collect()}
    assert found == {(i, f"{plain_fingerprint(text, 5):016x}"): group for (i, text), group in zip(rows, expected)}
    assert fingerprint_groups(docs.limit(0)).count() == 0

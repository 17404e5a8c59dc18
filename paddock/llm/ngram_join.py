"""Groups of documents whose word n-grams overlap almost fully, found exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.rows import broadcast_if_small, drop_rows, freeze, read_table, with_row_id

#: Words per n-gram, and the Jaccard similarity in percent from which documents link.
WORDS, PERCENT = 5, 80
#: Parity bits of a set, in 64-bit words.
PARITY = [f"b{i}" for i in range(16)]
#: N-grams in more sets than this are indexed in pairs, all others one by one.
COMMON = 32
#: Pairs in more sets than this give way to longer combinations.
CROWD = 64


def ngram_set(text: bytes, words: int) -> np.ndarray:
    """The distinct n-grams of a UTF-8 text as sorted 64-bit hashes, A-Z in lower case.

    A text of fewer words is one n-gram; one without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(words, len(found))
    grams = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    for _ in range(2):  # spread similar sums over all bits
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(grams ^ (grams >> np.uint64(32)))


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row's set size, a 128-bit digest of its set, and the set's n-grams with the lowest hashes.

    The hash limit is the same for all sets and leaves about twice as many
    n-grams as two linked sets may differ in.
    """
    limit = np.uint64(min(2**64 - 1, int(2**64 * 2 * (100 - percent) / 100)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, low = [], [], []
            for text in batch.column(2).cast(pa.binary()):
                grams = ngram_set(text.as_py() or b"", words)
                sizes.append(len(grams))
                digests.append(np.frombuffer(blake2b(grams.tobytes(), digest_size=16).digest(), np.int64))
                low.append(grams[: np.searchsorted(grams, limit)].view(np.int64))
            a, b = np.array(digests).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(low, pa.list_(pa.int64()))],
                ["row_id", "doc_id", "n", "set_a", "set_b", "low"],
            )

    numbered, row_id = with_row_id(docs)
    return freeze(
        numbered.select(F.col(row_id).alias("row_id"), "doc_id", "text").mapInArrow(
            summarise, "row_id long, doc_id long, n long, set_a long, set_b long, low array<long>"
        )
    )


def _linkable(summaries: DataFrame, percent: int) -> DataFrame:
    """One row per distinct set that may link with another: ``node`` (its first row), ``n``.

    An n-gram of one set alone can't be shared, and a set that links has few of those.
    """
    low = summaries.select("set_a", F.explode("low").alias("gram"))
    owners = low.groupBy("gram").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last"))
    alone = owners.where(F.col("set_a") == F.col("last")).groupBy("set_a").agg(F.count("*").alias("alone"))
    sets = summaries.where(F.col("n") * (100 - percent) >= percent).groupBy("set_a", "set_b")
    return (
        sets.agg(F.min("row_id").alias("node"), F.min("n").alias("n"))
        .join(alone, "set_a", "left")
        .where(F.coalesce("alone", F.lit(0)) <= most_missing(F.col("n"), percent))
        .select("node", "n")
    )


def most_missing(n: Column, percent: int) -> Column:
    """How many n-grams of a set of ``n`` can be missing from one that it links with."""
    return F.floor(n * (100 - percent) / 100)


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The n-grams of the chosen rows: ``node``, ``n``, ``grams`` and parity bits.

    Each n-gram flips one bit, so two sets differ in at least as many n-grams
    as their bits do.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text.as_py() or b"", words) for text in batch.column(1).cast(pa.binary())]
            size = 64 * len(PARITY)
            flips = np.array([np.bincount(s & np.uint64(size - 1), minlength=size) & 1 for s in sets], np.uint8)
            bits = np.packbits(flips.reshape(-1, size), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    *(pa.array(np.ascontiguousarray(c)) for c in bits.T),
                ],
                ["node", "n", "grams", *PARITY],
            )

    numbered, row_id = with_row_id(docs)
    texts = numbered.select(F.col(row_id).alias("node"), "text").join(broadcast_if_small(nodes.select("node")), "node")
    bits = ", ".join(f"{b} long" for b in PARITY)
    return freeze(texts.mapInArrow(read, f"node long, n long, grams array<long>, {bits}"))


def _combinations(grams: str, k: int) -> Column:
    """A key for each run of ``k`` neighbours in a list of n-grams."""
    last = F.slice(grams, F.lit(k), F.greatest(F.size(grams) - k + 1, F.lit(0)))
    return F.transform(last, lambda gram, i: F.xxhash64(*[F.get(grams, i + j) for j in range(k - 1)], gram))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """The keys under which each set is found: ``key``, ``node``, ``n`` and ``alone``, its n-grams that no other set has.

    All sets order their n-grams alike: rare before common. Two linked sets
    differ in at most d n-grams. Their first shared n-gram so has at most that
    many before it; if it is rare, both are indexed by it alone. If they share
    common ones only, all their rare ones are among the d. What is left of d
    can't part all neighbours in a prefix twice as long, so both are indexed by
    each pair of neighbours there.

    Texts put together from the same sentences crowd under such pairs. With l
    differences left, k (l + 1) shared n-grams hold an unparted run of k
    neighbours, and stand among the first k (l + 1) + l. So sets under a crowded
    pair are indexed by runs of k as well. Those with that many common
    n-grams share a run with every set they link with, and leave the pair.
    """
    grams = sets.select("node", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("sets")).where(F.col("sets") > 1)
    common = F.col("sets") > COMMON
    entry = F.struct(common.alias("common"), F.when(common, 0).otherwise(F.col("sets")).alias("sets"), "gram")
    ordered = grams.join(shared, "gram").groupBy("node").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    n, alone = F.col("n"), F.col("alone")
    rare, frequent = F.filter("entries", lambda e: ~e["common"]), F.filter("entries", lambda e: e["common"])
    split = (
        sets.select("node", "n")
        .join(ordered, "node")
        .withColumn("alone", n - F.size("entries"))
        .where(alone <= most_missing(n, percent))
        .select("node", "n", "alone", rare["gram"].alias("rare"), frequent["gram"].alias("frequent"))
    )
    run = run_length(percent)
    left = F.floor(n * (100 - percent) / percent) - alone - F.size("rare")
    first = lambda length: F.when(left >= 0, F.slice("frequent", F.lit(1), F.greatest(length, F.lit(0)).cast("int")))
    none = F.array().cast("array<long>")
    chosen = freeze(
        split.select(
            "node",
            "n",
            "alone",
            F.slice("rare", F.lit(1), (most_missing(n, percent) + 1 - alone).cast("int")).alias("singles"),
            F.coalesce(first(2 * left + 2), none).alias("prefix"),
            F.coalesce(first(run * (left + 1) + left), none).alias("longer"),
            (F.size("frequent") >= run * (left + 1) + left).alias("leaves"),
        )
    )
    fields = ["node", "n", "alone"]
    singles = chosen.select(*fields, F.explode("singles").alias("key"))
    pairs = chosen.select(*fields, "leaves", F.explode(_combinations("prefix", 2)).alias("key"))
    if run <= 2:
        return singles.union(pairs.drop("leaves"))
    crowded = broadcast_if_small(freeze(pairs.groupBy("key").count().where(F.col("count") > CROWD).select("key")))
    inside = pairs.join(crowded, "key", "left_semi")
    runs = chosen.join(inside.select("node").distinct(), "node", "left_semi")
    parts = [pairs.join(crowded, "key", "left_anti"), inside.where(~F.col("leaves"))]
    parts.append(runs.select(*fields, F.explode(_combinations("longer", run)).alias("key")))
    return reduce(DataFrame.union, (part.select(*fields, "key") for part in parts), singles)


def run_length(percent: int) -> int:
    """How many neighbouring n-grams index sets under crowded pairs: half of what fits in sets without rare ones."""
    return max(2, (2 * percent - 100) // (100 - percent) // 2) if percent < 100 else 8


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two index entries can belong to linked sets, from their sizes and lone n-grams."""
    both = F.col(f"{x}.n") + F.col(f"{y}.n")
    most_shared = F.least(*(F.col(f"{side}.n") - F.col(f"{side}.alone") for side in (x, y)))
    return (100 + percent) * most_shared >= percent * both


def _may_differ(x: str, y: str, percent: int) -> Column:
    """Whether two sets' parity bits leave room for a link."""
    flipped = [F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in PARITY]
    most = F.floor((F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent) / (100 + percent))
    return reduce(lambda a, b: a + b, flipped) <= most


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets overlap enough."""
    x, y = (sets.select(F.col("node").alias(k), F.col("grams").alias(f"grams_{k}")) for k in ("a", "b"))
    both = pairs.distinct().join(x, "a").join(y, "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return both.where(shared * 100 >= union * percent).select("a", "b")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents that reach each other by links between similar texts.

    Two documents link when their sets of ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` %. ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored. Returns ``row_id`` (see
    :func:`paddock.llm.rows.with_row_id`), ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest ``doc_id``) and ``first_row``.

    Equal sets count once. Under each index key all sets are first compared
    with one central set; sets that link with it are then connected, and only
    sets of different components are compared further. So groups of any size
    cost about one comparison per member, and no link is lost.

    Null and empty texts link with nothing; repeated rows link with each other;
    null ids are ignored in ``component_id``; an empty table gives an empty result.
    """
    summaries = _summaries(docs, words, percent)
    sets = _sets(docs, freeze(_linkable(summaries, percent)), words)
    entries = _index(sets, percent)
    fields = ("node", "n", "alone")
    central = F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), *fields))
    centres = entries.groupBy("key").agg(central.alias("p"), F.count("*").alias("entries")).where(F.col("entries") > 1)
    index = freeze(entries.join(centres.select("key", "p"), "key"))

    e = index.alias("e").where((F.col("e.node") != F.col("e.p.node")) & _may_link("e", "e.p", percent))
    links = freeze(_linked(e.select(F.col("e.node").alias("a"), F.col("e.p.node").alias("b")), sets, percent))
    found = connected_components(links)

    known = lambda node, name: found.select(F.col("node").alias(node), F.col("component").alias(name))
    placed = freeze(
        index.select("key", *fields, F.col("p.node").alias("centre"))
        .join(known("node", "own"), "node", "left")
        .join(known("centre", "central"), "centre", "left")
        .withColumns({"own": F.coalesce("own", "node"), "central": F.coalesce("central", "centre")})
    )
    strays = placed.where(F.col("own") != F.col("central"))
    bits = sets.select("node", *PARITY)
    x = strays.join(bits, "node").alias("x")
    y = placed.join(strays.select("key").distinct(), "key", "left_semi").join(bits, "node").alias("y")
    apart = (F.col("x.own") != F.col("y.own")) & ((F.col("y.own") == F.col("y.central")) | (F.col("x.node") < F.col("y.node")))
    possible = _may_link("x", "y", percent) & _may_differ("x", "y", percent)
    others = x.join(y, (F.col("x.key") == F.col("y.key")) & apart & possible)
    more = freeze(_linked(others.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent))
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    classes = (
        summaries.where(F.col("n") > 0)
        .groupBy("set_a", "set_b")
        .agg(F.min("row_id").alias("node"), F.min("doc_id").alias("first_doc"))
        .join(found, "node", "left")
        .withColumn("first_row", F.coalesce("component", "node"))
    )
    smallest = classes.groupBy("first_row").agg(F.min("first_doc").alias("component_id"))
    grouped = classes.select("set_a", "set_b", "first_row").join(smallest, "first_row")
    return (
        summaries.drop("low")
        .join(grouped, ["set_a", "set_b"], "left")
        .select(
            "row_id",
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            F.coalesce("first_row", "row_id").alias("first_row"),
        )
    )


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar texts."""
    return drop_rows(docs, similar_groups(docs, words, percent).where(F.col("row_id") != F.col("first_row")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups among all documents of ``root`` that share nine tenths of their three-word n-grams."""
    return similar_groups(read_table(spark, root, "documents"), words=3, percent=90).drop("row_id", "first_row")

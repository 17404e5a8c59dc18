"""Groups of near-copies: SimHash fingerprints that differ in at most two bits, found by Golay codewords."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.components import connected_components
from paddock.llm.rows import broadcast_if_small, freeze, read_table

#: Words per shingle, and the bits in which linked fingerprints may differ. The keys below are made for two.
WORDS, MOST_BITS = 5, 2
SEED = 42
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator of the binary Golay code: codewords of 23 bits, any two at least 7 bits apart.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11
#: Keys shared by more fingerprints than this are not searched pair by pair.
CROWD = 64
#: Shingles counted at once, to bound memory.
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text, A-Z in lower case: each bit as in most of its shingles' hashes.

    Repeated shingles count as often as they occur. A text of fewer words is
    one shingle; one without words has the fingerprint 0.
    """
    found = text.lower().split()
    size = min(words, len(found))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(found) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        some = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(value: int) -> int:
    """The remainder of a polynomial over two elements by the code's generator; 0 for codewords."""
    for bit in range(value.bit_length() - 1, CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - CHECK_BITS)
    return value


@lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each byte in each place, and the bits to flip for each remainder.

    Every word of 23 bits has one codeword within 3 bits, whose bits come
    first. Words at 3 bits from it have five more at 4 bits; others have none.
    """
    remainders = np.array([[_remainder(byte << 8 * place) for byte in range(256)] for place in range(3)])
    flips: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(CODE_BITS), weight):
            flipped = sum(1 << bit for bit in bits)
            flips[_remainder(flipped)].append(flipped)
    return remainders, np.array([f + [-1] * (6 - len(f)) for f in flips])


def nearby_codewords(values: np.ndarray) -> np.ndarray:
    """The numbers of all codewords within 4 bits of each value, the nearest first; -1 fills up six columns."""
    remainders, flips = _decoder()
    rest = remainders[0][values & 255] ^ remainders[1][values >> 8 & 255] ^ remainders[2][values >> 16]
    flip = flips[rest]
    return np.where(flip < 0, -1, (values[:, None] ^ flip) >> CHECK_BITS)


def index_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints (64-bit integers) are stored, and those under which they are looked up.

    Two differing bits leave one segment as it is and change at most one bit of
    the segment after it, in a circle. So each key is one whole segment and
    the number of a codeword near the next one. The codeword nearest to one
    fingerprint's segment, at most 3 bits away, is at most 4 bits from the
    other's. Unused places among the keys for lookups hold -1.
    """
    whole = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(whole >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    stored, searched = [], []
    for i, part in enumerate(parts):
        near = nearby_codewords(parts[(i + 1) % len(parts)])
        keys = np.where(near < 0, -1, ((i << 22 | part) << 12)[:, None] | near)
        stored.append(keys[:, 0])
        searched.append(keys)
    return np.stack(stored, axis=1), np.concatenate(searched, axis=1)


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", words) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "node"])

    return freeze(docs.select("doc_id", "text").mapInArrow(read, "doc_id long, node long"))


def _indexed(nodes: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (pa.array(list(k), pa.list_(pa.int64())) for k in index_keys(batch.column(0).to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *keys], ["node", "stored", "searched"])

    return freeze(nodes.mapInArrow(index, "node long, stored array<long>, searched array<long>"))


def near_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``node`` that connect all that differ in at most two bits.

    Pairs that share an index key are compared. Where very many share one,
    each of them instead names all fingerprints within one bit of it: two that
    name the same differ in at most two bits, and two that differ in two both
    name one in between. Linking each to the smallest that names the same
    connects them as all their pairs would.
    """
    indexed = _indexed(nodes)
    stored = indexed.select(F.col("node").alias("a"), F.explode("stored").alias("key"))
    searched = indexed.select(F.col("node").alias("b"), F.explode("searched").alias("key")).where(F.col("key") >= 0)
    crowded = broadcast_if_small(freeze(stored.groupBy("key").count().where(F.col("count") > CROWD).select("key")))

    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = stored.join(crowded, "key", "left_anti").join(searched, "key").where((differing > 0) & (differing <= MOST_BITS))

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)])
    members = searched.join(crowded, "key", "left_semi").select("b").distinct()
    named = members.select("b", F.explode(flips).alias("flip")).select("b", F.col("b").bitwiseXOR(F.col("flip")).alias("between"))
    first = named.groupBy("between").agg(F.min("b").alias("a"), F.count("*").alias("n")).where(F.col("n") > 1)
    starred = named.join(first, "between").where(F.col("a") != F.col("b"))
    return pairs.select("a", "b").union(starred.select("a", "b"))


def fingerprint_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link when the SimHashes of their ``words``-word shingles differ
    in at most :data:`MOST_BITS` bits; ``component_id`` is the smallest
    ``doc_id`` reachable by links. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.

    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows link with each other; null ids are ignored in ``component_id``; an
    empty table gives an empty result. Equal fingerprints count once in the search.
    """
    marked = _fingerprints(docs, words)
    nodes = marked.groupBy("node").agg(F.min("doc_id").alias("first_doc"))
    found = connected_components(near_links(nodes.select("node")))
    placed = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    grouped = placed.select("node", "component").join(smallest, "component")
    return marked.join(grouped, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints from three-word shingles of all documents of ``root``, and their groups."""
    return fingerprint_groups(read_table(spark, root, "documents"), words=3)

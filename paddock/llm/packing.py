"""Packing documents into training sequences of one length: concatenate and cut."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import freeze, read_table

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 1
#: Words whose ids a Python worker remembers; it starts afresh when full.
KNOWN_WORDS = 1_000_000
#: Marks that a tokenizer parts from a letter before them, and the end of the Latin letters.
END_MARKS = b".,;:!?\"')]}#*$%&"
LATIN_END = "\u0250"
#: Documents handled at once, to bound memory.
SLICE_ROWS = 500
TOKENIZER_FILE = "word_bpe_49k.json"


class WordEncoder(dict[bytes, bytes]):
    """Token ids of words, for tokenizers that drop white space and so see each word alone.

    Most words of a corpus come again and again, so the ids of each are found
    on first use and kept. Latin words go straight to the tokenizer's model, as
    nothing in them has to be normalized or split; the marks after them have
    ids of their own. All other words go through the whole tokenizer.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype, self.code = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        # Models of bytes know each byte by a printable character: its own, or the next free one.
        characters = sorted(ByteLevel.alphabet())
        free = iter([c for c in characters if ord(c) > 255])
        self.characters = {byte: chr(byte) if chr(byte) in characters else next(free) for byte in range(256)}
        if self._ids("one two\nThree") != self._ids("one") + self._ids("two") + self._ids("Three"):
            raise ValueError("the tokenizer does not treat words on their own")
        samples = "tokenizer Sequences na\u00efve STRASSE stra\u00dfe \u0152uvre \u00c9T\u00c9 \u0142\u00f3d\u017a".split()
        self.direct = all(self._model_ids(w.lower()) + self._ids(".,") == self._ids(w + ".,") for w in samples)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        """The ids of a word of small Latin letters, from the model alone."""
        text = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.tokenizer.model.tokenize(text)]

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(END_MARKS)
        small = stem.decode().lower()
        if self.direct and small.isalpha() and (small.isascii() or max(small) < LATIN_END):
            ids = array(self.code, self._model_ids(small)).tobytes()
            if stem != word:
                ids += self[word[len(stem) :]]
        else:
            ids = array(self.code, self._ids(word.decode())).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian bytes of ``self.dtype``."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.split())) for text in texts]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(spec)


def tokenize(docs: DataFrame, spec: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (bytes) and ``part`` (of the table) of every document, closed by ``end_id``; frozen."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                texts = rows.column(1).cast(pa.binary()).to_pylist()
                ids = [x + end for x in encoder.encode(text or b"" for text in texts)]
                counts = pa.array([len(x) // len(end) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
                )

    found = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")
    return freeze(found.withColumn("part", F.spark_partition_id()))


def pack(tokens: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lay frozen token rows end to end and cut them into sequences.

    The first pass sums the tokens of each stored partition; the sums of the
    earlier partitions say where in the whole each one starts, so the second
    pass cuts all partitions at once, in whatever tasks they are read. A
    document that crosses the end of a sequence gives one piece on either side.
    Only the last sequence can be short.

    Returns per piece ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` as little-endian unsigned 32-bit numbers.
    """
    sums = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    by_part = {r["part"]: r["n"] for r in sums}
    parts = range(max(by_part, default=-1) + 1)
    starts = [0, *accumulate(by_part.get(part, 0) for part in parts)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, current = 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                pieces = []
                for doc_id, count, raw, part in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    if part != current:
                        position, current = starts[part], part
                    ids = np.frombuffer(raw, f"<u{len(raw) // count}").astype("<u4")
                    start = 0
                    while start < count:
                        sequence, offset = divmod(position, sequence_tokens)
                        length = min(sequence_tokens - offset, count - start)
                        piece = ids[start : start + length].tobytes()
                        pieces.append((doc_id, start, length, count, sequence, offset, piece))
                        start, position = start + length, position + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces), [pa.int64()] * 6 + [pa.binary()])],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return tokens.select("doc_id", "n_tokens", "ids", "part").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack all of ``docs``; see :func:`pack` for the result.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is its closing id alone; repeated rows are packed one by one;
    an empty table gives an empty result. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return pack(tokenize(docs, file.read()))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents of ``root``, each with the checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

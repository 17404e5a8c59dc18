"""Packed sequences read back to the tokenizer's own output."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.packing import END_ID, SEQUENCE_TOKENS, TOKENIZER_FILE, document_sequences, pack_documents
from paddock.llm.rows import read_table

SCHEMA = "doc_id long, text string, start string, ids string"


def encoded(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def check_layout(pieces):
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and p.length > 0
        ends[p.sequence_id] += p.length
    assert all(ends[s] == SEQUENCE_TOKENS for s in range(len(ends) - 1)) and max(ends.values(), default=0) <= SEQUENCE_TOKENS


def test_all_documents(spark, small_root):
    pieces = document_sequences(spark, small_root).collect()
    check_layout(pieces)
    ids = {r.doc_id: encoded(r.text) for r in read_table(spark, small_root, "documents").collect()}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.doc_id]), zlib.crc32(part))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def test_layout_does_not_depend_on_the_tasks_that_read_it(spark, small_root):
    docs = read_table(spark, small_root, "documents").repartition(5, "doc_id")
    packed = pack_documents(docs)
    for pieces in (packed.coalesce(1), packed.coalesce(2), packed.limit(10**6), packed.repartition(3)):
        check_layout(pieces.select("sequence_id", "offset", "length").collect())


def test_odd_texts(spark):
    texts = [None, "", " \n", "<|endoftext|> a<|endoftext|>b", "<|ENDOFTEXT|>", "ΑΣ ΑΣ. É é it's", "a b\x1cc\x85d", "word, " * 30_000]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    pieces = pack_documents(docs).collect()
    check_layout(pieces)
    for i, text in enumerate(texts):
        if i == 5:
            continue
        ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == encoded(text)
    assert sum(p.length for p in pieces if p.doc_id == 5) == 2 * len(encoded(texts[5]))
    assert pack_documents(docs.limit(0)).count() == 0

"""Quality measures and verdicts against a plain reading of the texts."""

import re
from collections import Counter

import pytest

from paddock.llm.quality_rules import document_quality, judge_documents, keep_good_documents
from paddock.llm.rows import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, limits string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
        failed,
    )


def check(rows, docs):
    expected = sorted(((d.doc_id or 0), *measures(d.text)) for d in docs)
    assert sorted(((r[0] or 0), *r[1:7]) for r in rows) == expected
    assert not any(r.base_failed and r.kept for r in rows)


NAMED = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measures_of_all_documents(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    check(document_quality(spark, root).collect(), read_table(spark, root, "documents").collect())


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b c a b c", "x " * 5_000, "l m n\r\nl m n\r\n\n\n", "é b\x1cc d\x0be", "a b c d " * 60_000]
    rows = [(i, t, None if i % 2 else "en", None, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "q", "en", "s", "", "")], SCHEMA)
    check(judge_documents(docs).select(*NAMED).collect(), docs.collect())
    assert keep_good_documents(docs).columns == docs.columns
    assert judge_documents(docs.limit(0)).count() == 0


def test_limits_follow_the_source(spark):
    """Many symbols are normal in one made-up source and a fault in the other."""
    prose = [" ".join(f"w{i:03}x{j:02}" for j in range(60)) for i in range(600)]
    rows = [(i, t, "en", "prose", "", "") for i, t in enumerate(prose)]
    rows += [(1_000 + i, t.replace(" ", " ## "), "en", "code", "", "") for i, t in enumerate(prose)]
    rows.append((5_000, prose[0].replace(" ", " ## "), "en", "prose", "", ""))
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {r[0] for r in rows} - {5_000}


def test_one_more_document_does_not_change_the_verdict_on_its_group(spark):
    """Made-up sources of all sizes whose symbols are normal there, beside one large source without any."""
    words = lambda i: [f"w{i:04}x{j:02}" for j in range(60)]
    rows = [(i, " ".join(words(i)), "en", "prose", "", "") for i in range(1_000)]
    sizes = (20, 21, 50, 51, 199, 200)
    rows += [(10_000 + 1_000 * g + i, " # ".join(words(i)), "en", f"code {n}", "", "") for g, n in enumerate(sizes) for i in range(n)]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("source", "kept").count().collect()
    assert {(r.source, r["count"]) for r in judged if r.kept} == {("prose", 1_000), *((f"code {n}", n) for n in sizes)}

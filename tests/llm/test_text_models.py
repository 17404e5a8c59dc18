"""Learned scores on labelled and on made-up texts."""

from pyspark.sql import functions as F

from paddock.llm import quality_model
from paddock.llm.quality_model import BAD, GOOD, document_scores, label_posteriors, learn_quality, score_quality
from paddock.llm.rows import read_table
from paddock.llm.toxicity import document_toxicity, fit, score_toxicity

SCHEMA = "doc_id long, text string, score string, quality string"
ODD = [(0, None, "", ""), (1, "", "", ""), (2, "\n \n", "", ""), (2, "\n \n", "", ""), (None, "fine words here.", "", ""), (3, "word " * 100_000, "", "")]


def test_held_out_toxic_documents_are_found_and_clean_ones_left_alone(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.1")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    held_out = document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held_out.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_the_offending_sentence_is_located(spark):
    texts = [(f"Plain talk number {i}. You are a twit{i % 3}! More plain talk.", 1) for i in range(30)]
    texts += [(f"Plain talk number {i}. You are a friend! More plain talk.", 0) for i in range(300)]
    model = fit(texts)
    docs = spark.createDataFrame([*ODD, (9, "All good. What a Twit2. More talk.", "", "")], SCHEMA)
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert found[9].score > 0.5 and found[9].worst_sentence == "What a Twit2."
    assert all(r.score == 0 for i, r in found.items() if i != 9)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_quality_scores_agree_with_the_labels(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.01")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = document_scores(spark, root).join(labels, "doc_id").groupBy("label", "kept").count().collect()
    counts = {(r.label, r.kept): r["count"] for r in judged}
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
    assert counts[0, False] >= 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_odd_texts_have_a_quality(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    rows = score_quality(docs, learn_quality(docs)).collect()
    assert len(rows) == len(ODD)
    assert all(r.quality == 0 and not r.kept for r in rows if r.doc_id in (0, 1, 2))
    empty = docs.limit(0)
    assert score_quality(empty, learn_quality(empty)).count() == 0


def test_texts_without_white_space_are_read_to_their_end():
    good, bad = "Eine_Rede,dann_noch_eine.Und_" * 40, "##%%**&&||<>" * 100
    model = quality_model.fit([(good, 1.0), (bad, 0.0)] * 30)
    assert model.score(good * 50) > 0.5 > model.score(good + 5 * bad)


def test_posteriors_trust_the_heuristics_that_agree():
    votes = {(GOOD, GOOD, GOOD): 700, (BAD, BAD, GOOD): 90, (BAD, BAD, BAD): 90, (GOOD, GOOD, BAD): 120}
    good = label_posteriors(votes)
    assert good[GOOD, GOOD, BAD] > 0.9 and good[BAD, BAD, GOOD] < 0.1
    assert label_posteriors({}) == {}

"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import drop_rows, freeze, read_table, with_row_id, word_array

#: Texts with fewer words are rejected.
LEAST_WORDS = 50
#: Texts with more than this share of their words in repeated runs are rejected.
MOST_REPEATED = 0.5
#: What the adaptive rules look at, with the distance from the group's median
#: that is always allowed, whatever the group's spread.
SIGNALS = {
    "symbol_share": 0.05,
    "duplicate_line_share": 0.2,
    "repeated_share": 0.2,
    "word_length": 3.0,
}
#: Allowed distance above the median, in distances between median and upper quartile.
SPREADS = 6.0
#: With so many documents, a group's own limits and those of its language weigh the same.
PRIOR_DOCUMENTS = 20
#: Accuracy of the quantile sketches: the rank error is about 1.3 % at 200.
SKETCH_K = 200


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Counts over one text: characters in words, symbols, repeated lines."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def measure(docs: DataFrame) -> DataFrame:
    """Frozen ids, language, source and measures of every document; see :func:`judge_documents`.

    ``n_repeat_words`` counts the words inside runs of three words that the
    text has twice or more. Sorting the runs' hashes with their places puts
    equal runs side by side, so long texts cost little more per word.
    """
    numbered, row_id = with_row_id(docs)
    named = ["row_id", "doc_id", "lang", "source"]
    words = numbered.select(F.col(row_id).alias("row_id"), *named[1:], "text", word_array(F.col("text")).alias("words"))
    measures = {name: c.alias(name) for name, c in text_measures(F.col("text"), F.col("words")).items()}
    named += measures
    hashed = words.select(*named[:4], *measures.values(), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = hashed.select(
        *named,
        F.transform(
            F.slice("hashes", F.lit(3), F.greatest(F.size("hashes") - 2, F.lit(0))),
            lambda last, i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), last),
        ).alias("runs"),
    )
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    no_runs = F.lit(None).cast("array<struct<run:bigint,at:int>>")
    ordered = runs.select(
        *named, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed).otherwise(no_runs).alias("runs")
    )
    repeated = F.filter(
        "runs",
        lambda r, i: (F.get("runs", i - 1)["run"] == r["run"]) | (F.get("runs", i + 1)["run"] == r["run"]),
    )
    covered = F.flatten(F.transform(repeated, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))
    return freeze(
        ordered.select(
            *named, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words")
        )
    )


def signals() -> dict[str, Column]:
    """The adaptive rules' signals, each higher for worse texts, from the measures."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        # Five more lines keep one repeated line of a short text from weighing much.
        "duplicate_line_share": F.col("n_dup_lines") / (F.col("n_lines") + 5),
        "repeated_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The highest accepted value of each signal for every language and source.

    One quantile sketch per signal and group is built where the rows are and
    merged; the groups' sketches are merged again into those of the languages
    and of everything. The limit is the median plus the larger of a fixed
    margin and a multiple of the distance to the upper quartile. The fewer
    documents a group has, the more its limits lean on those of its language,
    and these on the limits of everything, without a size at which they change
    over.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(name) for name, c in signals().items()],
    )
    sketches = freeze(sketches)

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SIGNALS]
        )

    def limits(groups: DataFrame, name: str) -> DataFrame:
        def limit(signal: str, margin: float) -> Column:
            median = F.kll_sketch_get_quantile_double(signal, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(signal, F.lit(0.75))
            return (median + F.greatest(F.lit(margin), (upper - median) * SPREADS)).alias(signal)

        keys = [c for c in ("lang", "source") if c in groups.columns]
        return groups.select(*keys, F.struct("n", *[limit(s, m) for s, m in SIGNALS.items()]).alias(name))

    own, by_lang, overall = limits(sketches, "own"), limits(merged("lang"), "by_lang"), limits(merged(), "overall")
    o, b = own.alias("o"), by_lang.alias("b")
    joined = o.join(b, F.col("o.lang").eqNullSafe(F.col("b.lang"))).crossJoin(F.broadcast(overall))

    def blended(signal: str) -> Column:
        limit = F.col("overall")[signal]
        for group in ("by_lang", "own"):
            n = F.col(group)["n"]
            limit = (n * F.col(group)[signal] + PRIOR_DOCUMENTS * limit) / (n + PRIOR_DOCUMENTS)
        return limit.alias(signal)

    return joined.select("o.lang", "o.source", F.struct(*map(blended, SIGNALS)).alias("limits"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. ``base_failed`` marks texts of under :data:`LEAST_WORDS` words
    or mostly of repeated runs; ``kept`` is false for those and for texts above
    a limit of :func:`adaptive_limits`. A null or empty text has no words and
    fails; a null language or source is a group like any other; repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    measured = measure(docs)
    m, a = measured.alias("m"), adaptive_limits(measured).alias("a")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    within = F.lit(True)
    for name, signal in signals().items():
        within = within & (signal <= F.col("limits")[name])
    return m.join(
        a, F.col("m.lang").eqNullSafe(F.col("a.lang")) & F.col("m.source").eqNullSafe(F.col("a.source"))
    ).select("m.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    return drop_rows(docs, judge_documents(docs).where(~F.col("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdicts of all documents of ``root``."""
    judged = judge_documents(read_table(spark, root, "documents"))
    named = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*named, "lang", "source")

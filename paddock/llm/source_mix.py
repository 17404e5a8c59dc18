"""Mixing document sources to target weights that change during training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.rows import WORD, freeze, read_table, with_row_id

#: Weights of a source at evenly spaced moments of training, the first at its
#: start and the last at its end. They average 1, 2 and 3: the lightest sources
#: come early, the heaviest late.
SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))
#: A source is read at most this many times.
MOST_PASSES = 3
#: Documents per step of the prefix sums, on average.
BUCKET_ROWS = 2_000


def total_weight(schedule: Sequence[float]) -> float:
    """The integral of a piecewise linear schedule over training, from 0 to 1."""
    step = 1 / (len(schedule) - 1)
    return sum((a + b) / 2 * step for a, b in zip(schedule, schedule[1:]))


def moment_of(demand: Column, schedule: Sequence[float]) -> Column:
    """When (0 to 1) the schedule has asked for the fraction ``demand`` of its source's words.

    This inverts the schedule's integral, segment by segment.
    """
    step = 1 / (len(schedule) - 1)
    area = demand * F.lit(total_weight(schedule))
    before, result = 0.0, None
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        rest = F.greatest(area - F.lit(before), F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(a * a) + rest * F.lit(2 * (b - a) / step), F.lit(0.0)))
        moment = F.lit(i * step) + F.when(rest > 0, rest * 2 / (root + F.lit(a))).otherwise(F.lit(0.0))
        result = moment if result is None else F.when(area >= F.lit(before), moment).otherwise(result)
        before += (a + b) / 2 * step
    return F.least(result, F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], most_passes: int) -> DataFrame:
    """Words to take from each source: its weight's share of all words, within its cap.

    ``sizes`` has ``source`` and ``source_size``. What a capped source can't
    give goes to the others by weight. All sources below their caps take the
    same number of words per unit of weight, so with the sources in order of
    cap per weight one pass finds that number.
    """
    weights = F.array(*[F.lit(total_weight(s)) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("schedule", (F.row_number().over(by_name) - 1) % len(schedules)).select(
        "*", weights[F.col("schedule")].alias("weight"), (F.col("source_size") * most_passes).cast("double").alias("cap")
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(later)
    # Up to the last capped source the level only rises; the first source that stays below its cap sets it for the rest.
    leveled = ranked.withColumn("level", level).withColumn("free", F.col("cap") > F.col("weight") * F.col("level"))
    common = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)
    return leveled.withColumn("common", common["level"]).select(
        "source",
        "source_size",
        "schedule",
        F.coalesce(F.least("cap", F.col("weight") * F.col("common")), F.col("cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """How many words of each document a mix takes, and when in training.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a document's size is
    its number of words. Sources in order of name, null last, follow the
    schedules in turn. Each source is read in a fixed shuffled order, over and
    over, until its target is reached; the last pass may stop inside one
    document. Returns a frozen row per document: ``row_id`` (see
    :func:`paddock.llm.rows.with_row_id`), ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``taken`` and ``moments``, the training time
    (0 to 1) at which each of its readings starts.

    Documents without words take no part and have no moments; equal rows are
    mixed one by one; an empty table gives an empty result.
    """
    numbered, row_id = with_row_id(docs)
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    rows = freeze(
        numbered.select(F.col(row_id).alias("row_id"), "doc_id", "source", size.alias("size"), order.alias("order"))
    )
    targets = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, most_passes
    )
    buckets = rows.count() // BUCKET_ROWS + 1
    # Rows without words can be equal in any number, so they are dealt by row.
    place = F.when(F.col("size") > 0, F.col("order")).otherwise(F.xxhash64("row_id"))
    spread = rows.withColumn("bucket", F.floor((F.shiftrightunsigned(place, 11) / F.lit(float(2**53))) * buckets))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = spread.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    s, t = starts.alias("s"), targets.alias("t")
    placed = (
        ahead.alias("a")
        .join(s, F.col("a.source").eqNullSafe(F.col("s.source")) & (F.col("a.bucket") == F.col("s.bucket")))
        .join(t, F.col("a.source").eqNullSafe(F.col("t.source")))
        .select("a.*", "source_size", "target", "schedule", (F.col("bucket_start") + F.col("ahead")).alias("start"))
    )
    goal = F.round("target").cast("long")
    passes = [
        F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("source_size") * i - F.col("start")))
        for i in range(most_passes)
    ]
    moments = []
    for i, words in enumerate(passes):
        demand = (F.col("source_size") * i + F.col("start")) / F.greatest(goal, F.lit(1))
        when = reduce(
            lambda rest, k: F.when(F.col("schedule") == k, moment_of(demand, schedules[k])).otherwise(rest),
            range(len(schedules)),
            F.lit(None).cast("double"),
        )
        moments.append(F.when(words > 0, when))
    return placed.select(
        "row_id",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        reduce(lambda a, b: a + b, passes).cast("long").alias("taken"),
        F.array_compact(F.array(*moments)).alias("moments"),
    )


def training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of ``docs`` as training reads them: repeated, and range-sorted by moment.

    A document that the last pass leaves unfinished is kept whole.
    """
    numbered, row_id = with_row_id(docs)
    readings = mix.select(F.col("row_id").alias("_row"), F.explode("moments").alias("_moment"))
    return (
        numbered.join(readings, F.col(row_id) == F.col("_row"))
        .orderBy("_moment", "_row")
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents of ``root``, in the order of their first reading."""
    mix = mix_sources(read_table(spark, root, "documents"))
    first = F.try_element_at("moments", F.lit(1)).alias("position")
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", first).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )

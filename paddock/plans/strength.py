"""How much of a finishing position is owed to the driver, and how much to the car."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir
from paddock.sources.tables import SourceTables

#: Weight of the squared effects against the squared errors. It draws drivers
#: and cars with few races towards the average.
PENALTY = 10.0
#: Share of the first error that may be left in the drivers' effects.
PRECISION = 1e-9
#: Rounds of fitting between two checkpoints; a longer plan takes longer to make than to run.
ROUNDS_PER_PLAN = 5

DRIVER = ("driver",)
CAR = ("season", "constructor")


def driver_car_strength(race_results: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Places that each driver, and each team in each season, is worth; negative means better finishes.

    A linear model explains every finishing position by a constant, the
    driver's effect over all seasons and the team's effect in that season.
    Drivers who changed teams tell the two apart. Repeated results count once,
    and results with a NULL among their keys or position don't count. Returns
    ``kind`` (``driver`` or ``constructor``), ``id``, ``season`` (NULL for
    drivers), ``entries`` and ``places``. ``penalty`` must be above 0, as
    nothing else settles how a driver and a car that never part share their places.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be above 0")
    entries = (
        race_results.select(
            "season",
            "round",
            "Circuit_circuitId",
            F.col("Results_Driver_driverId").alias("driver"),
            F.col("Results_Constructor_constructorId").alias("constructor"),
            F.col("Results_position").alias("position"),
        )
        .dropna()
        .distinct()
    )
    checkpoint_dir(race_results.sparkSession)
    # Entries of one driver in one car differ only in position, so their mean stands for them.
    pairs = (
        entries.groupBy("driver", "season", "constructor")
        .agg(F.count("*").alias("entries"), F.avg("position").alias("position"))
        .checkpoint()
    )
    fitted = _fitted_drivers(pairs, penalty)
    # Effects are linear in the positions: a constant taken off all of these takes off as many times
    # the effects that positions of 1 would have. What it leaves unexplained adds up to 0.
    fitted = fitted.withColumns(
        {
            "car_places": _effect(F.col("position") - F.col("places"), CAR, penalty),
            "car_share": _effect(1 - F.col("share"), CAR, penalty),
        }
    ).checkpoint()
    constant = fitted.agg(
        F.sum(F.expr("entries * (position - places - car_places)")) / F.sum(F.expr("entries * (1 - share - car_share)"))
    ).first()[0]
    constant = F.lit(constant).cast("double")
    total = F.sum("entries").alias("entries")
    drivers = fitted.groupBy(*DRIVER).agg(total, F.first(F.col("places") - constant * F.col("share")).alias("places"))
    cars = fitted.groupBy(*CAR).agg(
        total, F.first(F.col("car_places") - constant * F.col("car_share")).alias("places")
    )
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("driver").alias("id"), F.lit(None).cast("bigint").alias("season"),
        "entries", "places",
    ).unionByName(
        cars.select(F.lit("constructor").alias("kind"), F.col("constructor").alias("id"), "season", "entries", "places")
    )


def _effect(unexplained: Column, keys: Sequence[str], penalty: float) -> Column:
    """The effect that a driver or car has, given what the other effects leave unexplained of its positions."""
    group = Window.partitionBy(*keys)
    return F.sum(F.col("entries") * unexplained).over(group) / (F.sum("entries").over(group) + penalty)


def _fitted_drivers(pairs: DataFrame, penalty: float) -> DataFrame:
    """``pairs`` with their driver's effect on the positions (``places``) and on positions of 1 (``share``).

    Each round fits the cars to the drivers and then the drivers to the cars.
    That alone converges slowly where drivers and cars seldom part, so every
    round goes further in the direction of the last ones (Chebyshev's method).
    How far, and how many rounds it takes, follows from ``kept``, the largest
    part of a driver's error that a plain round can keep. It depends on the
    races of a driver and a car, not on their number.
    """
    keeps = pairs.withColumn("keeps", _effect(F.lit(1.0), CAR, penalty)).groupBy(*DRIVER).agg(
        (F.sum(F.col("entries") * F.col("keeps")) / (F.sum("entries") + penalty)).alias("keeps")
    )
    kept = keeps.agg(F.max("keeps")).first()[0] or 0.0
    step, spread = 2 / (2 - kept), kept / (2 - kept)
    rate = spread / (1 + sqrt(1 - spread**2))
    rounds = ceil(log(PRECISION / 2) / log(rate)) if rate else 1

    effects = ["places", "share"]
    state = pairs.withColumns({name: F.lit(0.0) for name in [*effects, "last_places", "last_share"]})
    further = 1.0
    for number in range(1, rounds + 1):
        cars = {
            "car_places": _effect(F.col("position") - F.col("places"), CAR, penalty),
            "car_share": _effect(1 - F.col("share"), CAR, penalty),
        }
        drivers = {
            "new_places": _effect(F.col("position") - F.col("car_places"), DRIVER, penalty),
            "new_share": _effect(1 - F.col("car_share"), DRIVER, penalty),
        }
        state = state.withColumns(cars).withColumns(drivers).select(
            *pairs.columns,
            *[
                F.expr(f"last_{e} + {further!r}D * ({step!r}D * (new_{e} - {e}) + {e} - last_{e})").alias(e)
                for e in effects
            ],
            *[F.col(e).alias(f"last_{e}") for e in effects],
        )
        further = 1 / (1 - spread**2 / (2 if number == 1 else 4) * further)
        if number % ROUNDS_PER_PLAN == 0:
            state = state.checkpoint()
    return state.select(*pairs.columns, *effects)


def driver_car_strength_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_car_strength(SourceTables(spark, root).race_results)

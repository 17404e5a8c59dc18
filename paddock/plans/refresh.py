"""The whole warehouse refresh: pages to landing, staged, intermediate and mart tables.

Order of work, as a dependency graph rather than a script:

1. Load the landing tables from the fetched pages.
2. Check the source tables; upsert each staged table whose source passed.
3. Build the intermediate models over the staged tables and check them.
4. Write the marts whose inputs were all built and passed their checks,
   counting NULLs in their required columns on the way.
5. Check the marts.

A relation is *blocked* when a check on any relation it reads (directly or
through others) failed; blocked relations are not built and their checks are
reported as skipped with NULL failures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators.quality import check_not_null, unique_failures, union_all
from paddock.plans.checks import MODEL_NOT_NULL, MODEL_UNIQUE, SOURCE_NOT_NULL
from paddock.plans.intermediate import (
    int_circuits,
    int_constructors,
    int_constructorstandings,
    int_drivers,
    int_driverstandings,
    int_pitstops_strategy,
)
from paddock.plans.landing import load_landing_tables, read_landing
from paddock.plans.marts import (
    FACT_RESULTS_CLUSTER,
    dim_circuits,
    dim_constructors,
    dim_drivers,
    dim_race_status,
    dim_schedule,
    dim_seasons,
    fact_performances,
    fact_results,
)
from paddock.plans.staging import STAGED_NAMES, stage_category
from paddock.schemas import TABLE_SPECS
from paddock.session import path_join
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse

# What each built relation reads (sources are the flat tables and the lookups).
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    **{STAGED_NAMES[c]: (TABLE_SPECS[c].source_table,) for c in TABLE_SPECS},
    "int_circuits": ("race_calendar",),
    "int_constructors": ("stg_results", "constructor_aliases"),
    "int_drivers": ("stg_results",),
    "int_pitstops_strategy": ("stg_pitstops",),
    "int_driverstandings": ("stg_driverstandings",),
    "int_constructorstandings": ("stg_constructorstandings",),
    "dim_circuits": ("int_circuits", "country_regions"),
    "dim_constructors": ("int_constructors",),
    "dim_drivers": ("int_drivers",),
    "dim_race_status": ("stg_results", "status_categories"),
    "dim_schedule": ("race_calendar",),
    "dim_seasons": ("race_calendar",),
    "fact_results": ("stg_results", "stg_sprint", "constructor_aliases", "int_pitstops_strategy"),
    "fact_performances": ("int_driverstandings", "int_constructorstandings", "constructor_aliases"),
    "fact_performances_latest": ("int_driverstandings", "int_constructorstandings", "constructor_aliases"),
}


@dataclass
class CheckResult:
    relation: str
    check_name: str
    column_name: str
    failures: int | None
    skipped: bool


class Refresh:
    """State of one refresh run: built relations and check outcomes."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        self.spark = spark
        self.tables = SourceTables(spark, root)
        self.root = root
        self.wh = warehouse
        self.frames: dict[str, DataFrame] = {}
        self.failed: set[str] = set()
        self.filled: set[str] = set()
        self.results: list[CheckResult] = []

    def blocked(self, relation: str) -> bool:
        for parent in DEPENDS_ON.get(relation, ()):
            if parent in self.failed or self.blocked(parent):
                return True
            if parent in DEPENDS_ON and parent not in self.frames:
                return True
        return False

    def check(self, relation: str, df: DataFrame | None) -> None:
        """Run every check declared on ``relation`` (all skipped when it was not built)."""
        self.check_all([(relation, df)])

    def check_all(self, relations: list[tuple[str, DataFrame | None]]) -> None:
        """Run the checks of several relations as one job (skipped for relations not built)."""
        frames = []
        for relation, df in relations:
            not_null = SOURCE_NOT_NULL.get(relation, []) + MODEL_NOT_NULL.get(relation, [])
            unique = [c for m, c in MODEL_UNIQUE if m == relation]
            if df is None:
                for c in not_null:
                    self.results.append(CheckResult(relation, "not_null", c, None, True))
                for c in unique:
                    self.results.append(CheckResult(relation, "unique", c, None, True))
                continue
            if relation in self.filled:
                self.results += [CheckResult(relation, "not_null", c, 0, False) for c in not_null]
            elif not_null:
                frames.append(check_not_null(df, not_null, relation).withColumn("check_name", F.lit("not_null")))
            for c in unique:
                frames.append(unique_failures(df, c, relation).withColumn("check_name", F.lit("unique")))
        if not frames:
            return
        for row in union_all(frames).collect():
            failures = int(row["failures"])
            self.results.append(
                CheckResult(row["relation"], row["check_name"], row["column_name"], failures, False)
            )
            if failures > 0:
                self.failed.add(row["relation"])

    def report(self) -> DataFrame:
        """One row per check with its outcome."""
        rows = [(r.relation, r.check_name, r.column_name, r.failures, r.skipped) for r in self.results]
        return self.spark.createDataFrame(
            rows, "relation string, check_name string, column_name string, failures bigint, skipped boolean"
        )

    def build(self, relation: str, make) -> DataFrame | None:
        if self.blocked(relation):
            return None
        df = make()
        self.frames[relation] = df
        return df

    def write_mart(
        self,
        df: DataFrame,
        relation: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Write a mart, and note it as filled if no required column was NULL in any written row.

        Tasks that run again after a lost executor can count a NULL twice, but
        never turn one into none. So only a mart with NULLs has to be read
        again for their exact number.
        """
        required = MODEL_NOT_NULL.get(relation)
        if not required:
            return self.wh.write(df, "marts", relation, partition_by, cluster_by, gather=gather)
        nulls = Observation()
        counted = df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        table = self.wh.write(counted, "marts", relation, partition_by, cluster_by, gather=gather)
        # Nothing is counted where no row was written.
        if table.isEmpty() or not any(nulls.get.values()):
            self.filled.add(relation)
        return table


def warehouse_refresh(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the whole refresh and return one row per data check with its outcome."""
    wh = warehouse or Warehouse.for_source(spark, root)
    run = Refresh(spark, root, wh)
    load_landing_tables(run.tables.api_pages, wh)
    return build_models(
        run, lambda category: stage_category(spark, root, category, wh, landing=read_landing(wh, category))
    )


def build_models(run: Refresh, staged: Callable[[str], DataFrame]) -> DataFrame:
    """Check the sources, take every category's table from ``staged``, build and check all models on them."""
    t, wh, f = run.tables, run.wh, run.frames
    run.check_all([(source, t[source]) for source in SOURCE_NOT_NULL])
    for category, name in STAGED_NAMES.items():
        run.build(name, lambda c=category: staged(c))

    def view(name, make):
        return run.build(name, lambda: wh.publish(make(), "intermediate", name, "view"))

    view("int_circuits", lambda: int_circuits(t.race_calendar))
    view("int_constructors", lambda: int_constructors(f["stg_results"], t.constructor_aliases))
    view("int_drivers", lambda: int_drivers(f["stg_results"]))
    view("int_pitstops_strategy", lambda: int_pitstops_strategy(f["stg_pitstops"]))
    view("int_driverstandings", lambda: int_driverstandings(f["stg_driverstandings"]))
    view("int_constructorstandings", lambda: int_constructorstandings(f["stg_constructorstandings"]))
    run.check_all([("int_constructors", f.get("int_constructors")), ("int_circuits", f.get("int_circuits"))])

    def mart(name, make, partition_by=(), cluster_by=(), gather=True):
        return run.build(name, lambda: run.write_mart(make(), name, partition_by, cluster_by, gather))

    mart("dim_circuits", lambda: dim_circuits(f["int_circuits"], t.country_regions))
    mart("dim_constructors", lambda: dim_constructors(f["int_constructors"]))
    mart("dim_drivers", lambda: dim_drivers(f["int_drivers"]))
    mart("dim_race_status", lambda: dim_race_status(f["stg_results"], t.status_categories))
    mart("dim_schedule", lambda: dim_schedule(t.race_calendar))
    mart("dim_seasons", lambda: dim_seasons(t.race_calendar))
    mart(
        "fact_results",
        lambda: fact_results(f["stg_results"], f["stg_sprint"], t.constructor_aliases, f["int_pitstops_strategy"]),
        ["season"],
        FACT_RESULTS_CLUSTER,
    )
    mart(
        "fact_performances",
        lambda: fact_performances(
            f["int_driverstandings"], f["int_constructorstandings"], t.constructor_aliases, gather=True
        ),
        ["season"],
        gather=False,
    )
    mart(
        "fact_performances_latest",
        lambda: fact_performances(
            f["int_driverstandings"], f["int_constructorstandings"], t.constructor_aliases, latest_only=True
        ),
    )
    run.check_all(
        [("dim_circuits", f.get("dim_circuits")), ("dim_drivers", f.get("dim_drivers")),
         ("fact_results", f.get("fact_results"))]
    )

    return run.report()


def warehouse_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh of a source folder, in its own warehouse namespace (``refresh``)."""
    base = Warehouse.for_source(spark, root)
    return warehouse_refresh(spark, root, Warehouse(spark, path_join(base.root, "refresh")))

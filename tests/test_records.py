"""Field types, corrections, gaps, team history and changed files against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from conftest import assert_same_rows, data_root
from test_schedule import PAGES, page

from paddock.functions.casting import text_to_date, text_to_double, text_to_long
from paddock.plans.landing import flatten_pages, landing_batch
from paddock.plans.page_fields import page_field_types_job
from paddock.plans.records import corrections, driver_team_history, driver_team_history_job, late_corrections_job, missing_records_job
from paddock.plans.schedule import archive_schedule_files, file_changes
from paddock.plans.staging import STAGED_NAMES, staged_history
from paddock.schemas import TABLE_SPECS
from paddock.sources.tables import SourceTables

SCALES = pytest.mark.parametrize("root", ["sf0.001", "odd"], indirect=True)


@pytest.fixture
def root(request):
    return data_root(request.param)


@SCALES
def test_field_types(spark, root):
    tables = SourceTables(spark, root)
    texts = defaultdict(list)
    for category in TABLE_SPECS:
        for row in flatten_pages(tables.api_pages, category).collect():
            for field, text in row.asDict().items():
                if text is not None:
                    texts[category, field].append(text)
    every = sorted({t for ts in texts.values() for t in ts})
    casts = spark.createDataFrame([(t,) for t in every], "t string").select(
        "t", text_to_long("t").isNotNull(), text_to_double("t").isNotNull(), text_to_date("t").isNotNull()
    )
    kinds = {t: (0 if i else 1 if d else 2 if day else 3) for t, i, d, day in casts.collect()}
    expected = []
    for (category, field), found in texts.items():
        counts = [0] * 4
        for t in found:
            if t:
                counts[kinds[t]] += 1
        present = {k for k in range(4) if counts[k]}
        name = None if not present else next(
            (n for n, fit in (("bigint", {0}), ("double", {0, 1}), ("date", {2})) if present <= fit), "string"
        )
        expected.append((category, field, name, *counts))
    assert_same_rows(page_field_types_job(spark, root).collect(), expected)


def test_corrections_compare_sets_of_values(spark):
    schema = "season long, driver string, position long, note string"
    history = spark.createDataFrame(
        [(1, "a", 1, "x"), (1, "a", 1, "x"), (1, "b", 2, None), (1, "c", 3, "x"), (1, None, 4, "x"), (2, "a", 1, "x")], schema
    )
    batch = spark.createDataFrame(
        [(1, "a", 1, "x"), (1, "b", 3, ""), (1, "c", 3, "x"), (1, "c", 3, "y"), (1, "d", 5, None), (1, None, 9, "x")], schema
    )
    found = corrections(history, batch, ["season", "driver"]).collect()
    assert_same_rows(found, [(1, "b", "corrected", "note,position"), (1, "c", "corrected", "note"), (1, "d", "added", None)])


@SCALES
def test_late_corrections(spark, root):
    tables = SourceTables(spark, root)
    expected = []
    for category in ("results", "driverstandings"):
        columns = [name for _, _, name in TABLE_SPECS[category].columns]
        place = [columns.index(k) for k in ("season", "round", "driver_id")]

        def records(rows):
            found = defaultdict(list)
            for row in rows:
                if None not in (key := tuple(row[i] for i in place)):
                    found[key].append(row)
            return found

        old = records(map(tuple, staged_history(tables, category).collect()))
        landed = landing_batch(tables.api_pages, category, provenance=True)
        landed = landed.select(*[flat for flat, _, _ in TABLE_SPECS[category].columns], "_fetched_at")
        for key, rows in records(map(tuple, landed.collect())).items():
            last = max(r[-1].date() for r in rows)
            new = [r for r in rows if r[-1].date() == last]
            differ = [c for i, c in enumerate(columns) if {r[i] for r in new} != {r[i] for r in old.get(key, [])}]
            if key not in old or differ:
                change = ("corrected", ",".join(sorted(differ))) if key in old else ("added", None)
                expected.append((STAGED_NAMES[category], *key, None, *change))
    found = late_corrections_job(spark, root).where("relation IN ('stg_results', 'stg_driverstandings')")
    assert expected
    assert_same_rows(found.collect(), expected)


@SCALES
def test_missing_records(spark, root):
    tables = SourceTables(spark, root)

    def numbers(table, number, driver=None):
        found = defaultdict(set)
        columns = ["season", "round", "Circuit_circuitId", number, *([driver] if driver else [])]
        for r in map(tuple, tables[table].select(*columns).distinct().collect()):
            if None not in r and r[3] >= 1:
                found[r[:3], r[4] if driver else ""].add(r[3])
        return found

    results, driver = numbers("race_results", "Results_position"), "Results_Driver_driverId"
    pairs = {
        "race_results": (results, results),
        "sprint_results": (numbers("sprint_results", "SprintResults_position"),) * 2,
        "qualifying_results": (numbers("qualifying_results", "QualifyingResults_position"),) * 2,
        "pit_stops": (numbers("pit_stops", "PitStops_stop", "PitStops_driverId"),) * 2,
        "lap_timings": (numbers("race_results", "Results_laps", driver), numbers("lap_timings", "Laps_number", "Laps_Timings_driverId")),
    }
    expected = defaultdict(lambda: [0, 0])
    for name, (implied, found) in pairs.items():
        for (race, who), values in implied.items():
            expected[name, *race][0] += max(values)
            expected[name, *race][1] += max(values) - sum(n <= max(values) for n in found.get((race, who), ()))
    assert_same_rows(missing_records_job(spark, root).collect(), [(*k, *v) for k, v in expected.items()])


def test_spells_with_a_team(spark):
    entry = "season long, round long, Results_Driver_driverId string, Results_Constructor_constructorId string"
    rows = [(1, 1, "d", "old"), (1, 3, "d", "new"), (2, 1, "d", "new"), (2, 1, "d", "z"), (2, 2, "d", "b"), (2, 2, "d", "b")]
    rows += [(2, 3, "d", "new"), (2, 4, "d", None), (None, 1, "d", "q"), (5, 1, "e", "b")]
    aliases = spark.createDataFrame([("old", "new"), ("new", None), ("b", None)], "constructor_id string, new_id string")
    found = driver_team_history(spark.createDataFrame(rows, entry), aliases).collect()
    expected = [("d", 1, "new", 1, 1, 2, 1, 3), ("d", 2, "b", 2, 2, 2, 2, 1), ("d", 3, "new", 2, 3, 2, 3, 1), ("e", 1, "b", 5, 1, 5, 1, 1)]
    assert_same_rows(found, expected)


@SCALES
def test_every_race_of_a_driver_lies_in_one_spell(spark, root):
    entries = SourceTables(spark, root).race_results.select(
        "Results_Driver_driverId", "season", "round", "Results_Constructor_constructorId"
    )
    races = {r[:3] for r in map(tuple, entries.collect()) if None not in r}
    assert sum(r.races for r in driver_team_history_job(spark, root).collect()) == len(races)


def test_changed_files_between_runs(spark, tmp_path):
    rows = [
        page(1, "a", 1, 0, ["1"], "3"), page(2, "a", 1, 2, ["2"], "3"), page(3, "a", 1, 4, ["3"], "3"),
        page(4, "a", 2, 0, ["1"], "3"), page(5, "a", 2, 2, ["7"], "3"), page(6, "a", 2, 6, ["é"], "3"),
        page(7, "a", 3, 0, [], "3", 500),  # a run without any file
        page(8, "a", 4, 0, ["1"], "3"), page(9, "b", 1, 0, ["1"], "1"),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    folder = str(tmp_path / "files")
    runs = pages.selectExpr("series", "to_date(fetched_at) AS fetch_day")
    size = {r[0]: len(r[6].encode()) for r in rows}
    day = lambda n: dt.date(2020, 1, n)
    expected = [
        *[("a", day(1), at, "new", None, size[i]) for i, at in ((1, 0), (2, 2), (3, 4))],
        ("a", day(2), 2, "changed", size[2], size[5]), ("a", day(2), 4, "vanished", size[3], None), ("a", day(2), 6, "new", None, size[6]),
        *[("a", day(3), at, "vanished", size[i], None) for i, at in ((4, 0), (5, 2), (6, 6))],
        ("a", day(4), 0, "new", None, size[8]), ("b", day(1), 0, "new", None, size[9]),
    ]
    for _ in range(2):
        assert_same_rows(file_changes(archive_schedule_files(pages, folder), runs).collect(), expected)
    assert sum(f.startswith("part-") for _, _, files in os.walk(folder) for f in files) == 8

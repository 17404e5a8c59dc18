"""Expected results as SQL (DuckDB dialect) for the racing analytics.

Each constant states what the matching function in ``paddock.plans.analytics``
returns, written independently as one SQL query over the source tables
registered as views under their table names. Tests run both and compare.
"""

from __future__ import annotations

_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, {_NUM}) THEN TRY_CAST({expr} AS DOUBLE) END)"


def duration_seconds_sql(col: str) -> str:
    """The duration rule as a DuckDB expression over text column ``col``."""
    colon = f"string_split({col}, ':')"
    after = f"{colon}[2]"
    return (
        f"(CASE WHEN len({colon}) = 2 AND len(string_split({after}, '.')) = 2 THEN "
        f"{_num(f'{colon}[1]')} * 60 + {_num(f'string_split({after}, {chr(39)}.{chr(39)})[1]')}"
        f" + {_num(f'string_split({after}, {chr(39)}.{chr(39)})[2]')} / 1000 "
        f"WHEN len({colon}) = 1 AND len(string_split({col}, '.')) = 2 THEN "
        f"{_num(f'string_split({col}, {chr(39)}.{chr(39)})[1]')}"
        f" + {_num(f'string_split({col}, {chr(39)}.{chr(39)})[2]')} / 1000 "
        "END)"
    )


_LAP_SECONDS = duration_seconds_sql("Laps_Timings_time")

PIT_DURATION_SECONDS_SQL = f"""
SELECT season, round, PitStops_driverId AS driver_id, PitStops_stop AS stop,
       PitStops_duration AS pit_duration, {duration_seconds_sql('PitStops_duration')} AS seconds
FROM pit_stops
"""

LAP_TIME_SECONDS_SQL = f"""
SELECT season, round, Laps_number AS lap, Laps_Timings_driverId AS driver_id,
       Laps_Timings_time AS lap_time, {_LAP_SECONDS} AS seconds
FROM lap_timings
"""

_TIMED = f"""
SELECT season, round, Circuit_circuitId AS circuit_id, Laps_Timings_driverId AS driver_id,
       Laps_number AS lap, Laps_Timings_position AS position, {_LAP_SECONDS} AS seconds
FROM lap_timings
"""

DRIVER_RACE_LAP_STATS_SQL = f"""
WITH t AS ({_TIMED}),
per_lap AS (
  SELECT season, round, circuit_id, driver_id, lap, min(seconds) AS seconds
  FROM t
  WHERE season IS NOT NULL AND round IS NOT NULL AND circuit_id IS NOT NULL
    AND driver_id IS NOT NULL AND lap IS NOT NULL AND seconds IS NOT NULL
  GROUP BY ALL
)
SELECT season, round, circuit_id, driver_id, count(*) AS laps,
       min(seconds) AS best_lap_seconds, avg(seconds) AS mean_lap_seconds
FROM per_lap GROUP BY ALL
"""

RACE_FASTEST_LAPS_SQL = f"""
WITH t AS (
  SELECT * FROM ({_TIMED}) x
  WHERE season IS NOT NULL AND round IS NOT NULL AND circuit_id IS NOT NULL
    AND driver_id IS NOT NULL AND seconds IS NOT NULL
),
best AS (SELECT season, round, circuit_id, min(seconds) AS seconds FROM t GROUP BY ALL)
SELECT t.season, t.round, t.circuit_id, t.driver_id, min(t.lap) AS lap, min(t.seconds) AS seconds
FROM t JOIN best USING (season, round, circuit_id, seconds)
GROUP BY t.season, t.round, t.circuit_id, t.driver_id
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH t AS (
  SELECT * FROM ({_TIMED}) x
  WHERE season IS NOT NULL AND round IS NOT NULL AND circuit_id IS NOT NULL
    AND driver_id IS NOT NULL AND seconds IS NOT NULL
),
best AS (SELECT circuit_id, min(seconds) AS seconds FROM t GROUP BY ALL)
SELECT DISTINCT t.circuit_id, t.season, t.round, t.driver_id, t.seconds
FROM t JOIN best USING (circuit_id, seconds)
"""

LAP_LEADERS_SQL = """
SELECT season, round, Circuit_circuitId AS circuit_id, Laps_Timings_driverId AS driver_id,
       count(DISTINCT Laps_number) AS laps_led
FROM lap_timings
WHERE Laps_Timings_position = 1 AND season IS NOT NULL AND round IS NOT NULL
  AND Circuit_circuitId IS NOT NULL AND Laps_Timings_driverId IS NOT NULL AND Laps_number IS NOT NULL
GROUP BY ALL
"""

CONFLICTING_LAP_TIMES_SQL = """
SELECT season, round, Laps_number AS lap, Laps_Timings_driverId AS driver_id,
       count(DISTINCT Laps_Timings_time) AS times, count(*) AS rows
FROM lap_timings
WHERE season IS NOT NULL AND round IS NOT NULL AND Laps_number IS NOT NULL
  AND Laps_Timings_driverId IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT Laps_Timings_time) >= 2
"""

POSITION_CHANGES_SQL = """
SELECT season, round, Circuit_circuitId AS circuit_id, Results_Driver_driverId AS driver_id,
       Results_grid AS grid, Results_position AS final_position,
       Results_grid - Results_position AS places_gained
FROM (SELECT DISTINCT * FROM race_results) r
WHERE Results_grid IS NOT NULL AND Results_grid > 0 AND Results_position IS NOT NULL
"""

DRIVER_SEASON_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM race_results
  WHERE season IS NOT NULL AND Results_Driver_driverId IS NOT NULL
)
SELECT season, Results_Driver_driverId AS driver_id,
       count(DISTINCT (round, Circuit_circuitId)) AS races,
       count(*) FILTER (WHERE Results_positionText = '1') AS wins,
       count(*) FILTER (WHERE Results_positionText IN ('1', '2', '3')) AS podiums,
       sum(coalesce(Results_points, 0)) AS points
FROM r GROUP BY ALL
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH q AS (
  SELECT season, round, Circuit_circuitId AS circuit_id,
         QualifyingResults_Driver_driverId AS driver_id,
         least({duration_seconds_sql('QualifyingResults_Q1')},
               {duration_seconds_sql('QualifyingResults_Q2')},
               {duration_seconds_sql('QualifyingResults_Q3')}) AS best_seconds
  FROM (SELECT DISTINCT * FROM qualifying_results) d
  WHERE QualifyingResults_Driver_driverId IS NOT NULL
)
SELECT season, round, circuit_id, driver_id, best_seconds,
       best_seconds - min(best_seconds) OVER (PARTITION BY season, round, circuit_id) AS gap_seconds
FROM q
"""

RETIREMENT_CATEGORIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results),
c AS (
  SELECT r.season, coalesce(s.category, 'Unknown') AS category
  FROM r LEFT JOIN status_categories s ON r.Results_status = s.status
),
g AS (SELECT season, category, count(*) AS entries FROM c GROUP BY ALL)
SELECT season, category, entries,
       entries / sum(entries) OVER (PARTITION BY season) AS share
FROM g
"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM race_results
  WHERE season IS NOT NULL AND Results_Constructor_constructorId IS NOT NULL
),
m AS (
  SELECT r.season, r.round, r.Circuit_circuitId, r.Results_positionText, r.Results_points,
         coalesce(a.new_id, r.Results_Constructor_constructorId) AS constructor_id
  FROM r LEFT JOIN constructor_aliases a ON a.constructor_id = r.Results_Constructor_constructorId
)
SELECT season, constructor_id,
       count(DISTINCT (round, Circuit_circuitId)) AS races,
       count(*) FILTER (WHERE Results_positionText = '1') AS wins,
       count(*) FILTER (WHERE Results_positionText IN ('1', '2', '3')) AS podiums,
       sum(coalesce(Results_points, 0)) AS points
FROM m GROUP BY ALL
"""

PIT_STOP_TIME_LOSS_SQL = f"""
WITH s AS (
  SELECT season, round, PitStops_driverId AS driver_id, PitStops_stop AS stop,
         min({duration_seconds_sql('PitStops_duration')}) AS seconds
  FROM pit_stops
  WHERE season IS NOT NULL AND round IS NOT NULL AND PitStops_driverId IS NOT NULL AND PitStops_stop IS NOT NULL
  GROUP BY ALL
),
d AS (SELECT season, round, driver_id, count(*) AS stops, sum(seconds) AS pit_seconds FROM s GROUP BY ALL),
r AS (
  SELECT season, round, Results_Driver_driverId AS driver_id, min(Results_Time_millis) / 1000.0 AS race_seconds
  FROM race_results GROUP BY ALL
)
SELECT d.season, d.round, d.driver_id, d.stops, d.pit_seconds, r.race_seconds,
       d.pit_seconds / r.race_seconds AS pit_share
FROM d LEFT JOIN r ON d.season = r.season AND d.round = r.round AND d.driver_id = r.driver_id
"""

ON_TRACK_PASSES_SQL = """
WITH places AS (
  SELECT season, round, Circuit_circuitId AS circuit_id, Laps_Timings_driverId AS driver_id, Laps_number AS lap,
         min(Laps_Timings_position) AS place
  FROM lap_timings
  WHERE season IS NOT NULL AND round IS NOT NULL AND Circuit_circuitId IS NOT NULL
    AND Laps_Timings_driverId IS NOT NULL AND Laps_number IS NOT NULL AND Laps_Timings_position IS NOT NULL
  GROUP BY ALL
),
moves AS (
  SELECT now.*, earlier.place AS before
  FROM places now JOIN places earlier USING (season, round, circuit_id, driver_id)
  WHERE earlier.lap = now.lap - 1 AND NOT EXISTS (
    FROM pit_stops p
    WHERE p.season = now.season AND p.round = now.round AND p.Circuit_circuitId = now.circuit_id
      AND p.PitStops_driverId = now.driver_id AND p.PitStops_lap = now.lap)
    AND NOT EXISTS (
    FROM pit_stops p
    WHERE p.season = now.season AND p.round = now.round AND p.Circuit_circuitId = now.circuit_id
      AND p.PitStops_driverId = now.driver_id AND p.PitStops_lap = now.lap - 1)
),
passes AS (
  SELECT season, round, circuit_id, a.driver_id AS winner, b.driver_id AS loser
  FROM moves a JOIN moves b USING (season, round, circuit_id, lap)
  WHERE a.before > b.before AND a.place < b.place
),
counts AS (
  SELECT season, round, circuit_id, winner AS driver_id, 1 AS won, 0 AS lost FROM passes
  UNION ALL SELECT season, round, circuit_id, loser, 0, 1 FROM passes
  UNION ALL SELECT DISTINCT season, round, circuit_id, driver_id, 0, 0 FROM places
)
SELECT season, round, circuit_id, driver_id, sum(won)::BIGINT AS passes, sum(lost)::BIGINT AS passed_by
FROM counts GROUP BY ALL
"""

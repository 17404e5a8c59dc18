"""Declared specs of the eight racing tables.

Each category of API page lands in one flat table whose columns are the nested
JSON paths joined by ``_``. The spec gives every flat column its landing
type and its staged name, plus the upsert key and clustering of the staged
table. Landing types are the four the warehouse uses: bigint, double, date and
string.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
}

# The race columns that lead the five race tables: flat name, type, staged name.
RACE_COLUMNS = [
    ("season", "bigint", "season"),
    ("round", "bigint", "round"),
    ("url", "string", "race_url"),
    ("raceName", "string", "raceName"),
    ("Circuit_circuitId", "string", "Circuit_circuitId"),
    ("Circuit_url", "string", "circuit_url"),
    ("Circuit_circuitName", "string", "Circuit_circuitName"),
    ("Circuit_Location_lat", "double", "Circuit_Location_lat"),
    ("Circuit_Location_long", "double", "Circuit_Location_long"),
    ("Circuit_Location_locality", "string", "Circuit_Location_locality"),
    ("Circuit_Location_country", "string", "Circuit_Location_country"),
    ("date", "date", "race_date"),
    ("time", "string", "race_time"),
]

# Flat column, landing type and staged name of each table's own columns, in order.
RESULTS_COLUMNS = [
    ("Results_number", "bigint", "car_number"),
    ("Results_position", "bigint", "final_position"),
    ("Results_positionText", "string", "position_text"),
    ("Results_points", "double", "points_scored"),
    ("Results_Driver_driverId", "string", "driver_id"),
    ("Results_Driver_permanentNumber", "string", "permanent_number"),
    ("Results_Driver_code", "string", "driver_code"),
    ("Results_Driver_url", "string", "driver_url"),
    ("Results_Driver_givenName", "string", "driver_given_name"),
    ("Results_Driver_familyName", "string", "driver_family_name"),
    ("Results_Driver_dateOfBirth", "date", "driver_birthdate"),
    ("Results_Driver_nationality", "string", "driver_nationality"),
    ("Results_Constructor_constructorId", "string", "constructor_id"),
    ("Results_Constructor_url", "string", "constructor_url"),
    ("Results_Constructor_name", "string", "constructor_name"),
    ("Results_Constructor_nationality", "string", "constructor_nationality"),
    ("Results_grid", "bigint", "grid_position"),
    ("Results_laps", "bigint", "laps_completed"),
    ("Results_status", "string", "race_status"),
    ("Results_Time_millis", "bigint", "total_time_millis"),
    ("Results_Time_time", "string", "total_time"),
    ("Results_FastestLap_rank", "bigint", "fastest_lap_rank"),
    ("Results_FastestLap_lap", "bigint", "fastest_lap_number"),
    ("Results_FastestLap_Time_time", "string", "fastest_lap_time"),
    ("Results_FastestLap_AverageSpeed_units", "string", "fastest_lap_speed_units"),
    ("Results_FastestLap_AverageSpeed_speed", "double", "fastest_lap_speed"),
]

SPRINT_COLUMNS = [
    ("SprintResults_number", "bigint", "car_number"),
    ("SprintResults_position", "bigint", "final_position"),
    ("SprintResults_positionText", "string", "position_text"),
    ("SprintResults_points", "double", "points_scored"),
    ("SprintResults_Driver_driverId", "string", "driver_id"),
    ("SprintResults_Driver_permanentNumber", "bigint", "permanent_number"),
    ("SprintResults_Driver_code", "string", "driver_code"),
    ("SprintResults_Driver_url", "string", "driver_url"),
    ("SprintResults_Driver_givenName", "string", "driver_given_name"),
    ("SprintResults_Driver_familyName", "string", "driver_family_name"),
    ("SprintResults_Driver_dateOfBirth", "date", "driver_dob"),
    ("SprintResults_Driver_nationality", "string", "driver_nationality"),
    ("SprintResults_Constructor_constructorId", "string", "constructor_id"),
    ("SprintResults_Constructor_url", "string", "constructor_url"),
    ("SprintResults_Constructor_name", "string", "constructor_name"),
    ("SprintResults_Constructor_nationality", "string", "constructor_nationality"),
    ("SprintResults_grid", "bigint", "grid_position"),
    ("SprintResults_laps", "bigint", "laps_completed"),
    ("SprintResults_status", "string", "race_status"),
    ("SprintResults_Time_millis", "string", "total_time_millis"),
    ("SprintResults_Time_time", "string", "total_time"),
    ("SprintResults_FastestLap_lap", "bigint", "fastest_lap_number"),
    ("SprintResults_FastestLap_Time_time", "string", "fastest_lap_time"),
]

QUALIFYING_COLUMNS = [
    ("QualifyingResults_number", "bigint", "car_number"),
    ("QualifyingResults_position", "bigint", "position"),
    ("QualifyingResults_Driver_driverId", "string", "driver_id"),
    ("QualifyingResults_Driver_permanentNumber", "bigint", "permanent_number"),
    ("QualifyingResults_Driver_code", "string", "driver_code"),
    ("QualifyingResults_Driver_url", "string", "driver_url"),
    ("QualifyingResults_Driver_givenName", "string", "driver_given_name"),
    ("QualifyingResults_Driver_familyName", "string", "driver_family_name"),
    ("QualifyingResults_Driver_dateOfBirth", "date", "driver_dob"),
    ("QualifyingResults_Driver_nationality", "string", "driver_nationality"),
    ("QualifyingResults_Constructor_constructorId", "string", "constructor_id"),
    ("QualifyingResults_Constructor_url", "string", "constructor_url"),
    ("QualifyingResults_Constructor_name", "string", "constructor_name"),
    ("QualifyingResults_Constructor_nationality", "string", "constructor_nationality"),
    ("QualifyingResults_Q1", "string", "q1_time"),
    ("QualifyingResults_Q2", "string", "q2_time"),
    ("QualifyingResults_Q3", "string", "q3_time"),
]

PITSTOP_COLUMNS = [
    ("PitStops_driverId", "string", "driver_id"),
    ("PitStops_lap", "bigint", "lap"),
    ("PitStops_stop", "bigint", "stop"),
    ("PitStops_time", "string", "pit_time"),
    ("PitStops_duration", "string", "pit_duration"),
]

LAP_COLUMNS = [
    ("Laps_number", "bigint", "Laps_number"),
    ("Laps_Timings_driverId", "string", "driver_id"),
    ("Laps_Timings_position", "bigint", "position"),
    ("Laps_Timings_time", "string", "lap_time"),
]

DRIVER_STANDING_COLUMNS = [
    ("season", "bigint", "season"),
    ("round", "bigint", "round"),
    ("DriverStandings_position", "bigint", "position"),
    ("DriverStandings_positionText", "string", "position_text"),
    ("DriverStandings_points", "double", "points"),
    ("DriverStandings_wins", "bigint", "wins"),
    ("DriverStandings_Driver_driverId", "string", "driver_id"),
    ("DriverStandings_Driver_permanentNumber", "bigint", "permanent_number"),
    ("DriverStandings_Driver_code", "string", "driver_code"),
    ("DriverStandings_Driver_url", "string", "driver_url"),
    ("DriverStandings_Driver_givenName", "string", "given_name"),
    ("DriverStandings_Driver_familyName", "string", "family_name"),
    ("DriverStandings_Driver_dateOfBirth", "date", "date_of_birth"),
    ("DriverStandings_Driver_nationality", "string", "nationality"),
    ("DriverStandings_Constructors_constructorId", "string", "constructor_id"),
    ("DriverStandings_Constructors_url", "string", "constructor_url"),
    ("DriverStandings_Constructors_name", "string", "constructor_name"),
    ("DriverStandings_Constructors_nationality", "string", "constructor_nationality"),
]

CONSTRUCTOR_STANDING_COLUMNS = [
    ("season", "bigint", "season"),
    ("round", "bigint", "round"),
    ("ConstructorStandings_position", "bigint", "position"),
    ("ConstructorStandings_positionText", "string", "position_text"),
    ("ConstructorStandings_points", "double", "points"),
    ("ConstructorStandings_wins", "bigint", "wins"),
    ("ConstructorStandings_Constructor_constructorId", "string", "constructor_id"),
    ("ConstructorStandings_Constructor_url", "string", "constructor_url"),
    ("ConstructorStandings_Constructor_name", "string", "constructor_name"),
    ("ConstructorStandings_Constructor_nationality", "string", "constructor_nationality"),
]

CALENDAR_COLUMNS = [c for c in RACE_COLUMNS if c[0] != "time"]
CALENDAR_SCHEMA = StructType([StructField(n, _TYPES[t], True) for n, t, _ in CALENDAR_COLUMNS])


@dataclass(frozen=True)
class TableSpec:
    """How one API category lands, stages and upserts."""

    category: str
    source_table: str
    envelope: str
    payload_path: tuple[str, ...]
    columns: list[tuple[str, str, str]]
    upsert_key: tuple[str, ...]
    cluster_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def flat_names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def staged_names(self) -> list[str]:
        return [c[2] for c in self.columns]

    @property
    def landing_schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t], True) for n, t, _ in self.columns])

    @property
    def staged_schema(self) -> StructType:
        return StructType([StructField(s, _TYPES[t], True) for _, t, s in self.columns])

    def type_of(self, flat_name: str) -> DataType:
        for name, type_name, _ in self.columns:
            if name == flat_name:
                return _TYPES[type_name]
        raise KeyError(flat_name)


TABLE_SPECS: dict[str, TableSpec] = {
    "results": TableSpec(
        "results", "race_results", "RaceTable", ("Results",),
        RACE_COLUMNS + RESULTS_COLUMNS,
        ("season", "round", "driver_id", "final_position"), ("round", "final_position"),
    ),
    "sprint": TableSpec(
        "sprint", "sprint_results", "RaceTable", ("SprintResults",),
        RACE_COLUMNS + SPRINT_COLUMNS,
        ("season", "round", "driver_id", "final_position"), ("round", "final_position"),
    ),
    "qualifying": TableSpec(
        "qualifying", "qualifying_results", "RaceTable", ("QualifyingResults",),
        RACE_COLUMNS + QUALIFYING_COLUMNS,
        ("season", "round", "driver_id", "position"), ("round", "position"),
    ),
    "pitstops": TableSpec(
        "pitstops", "pit_stops", "RaceTable", ("PitStops",),
        RACE_COLUMNS + PITSTOP_COLUMNS,
        ("season", "round", "stop", "driver_id"), ("round",),
    ),
    "laps": TableSpec(
        "laps", "lap_timings", "RaceTable", ("Laps", "Timings"),
        RACE_COLUMNS + LAP_COLUMNS,
        ("season", "round", "Laps_number", "driver_id"),
    ),
    "driverstandings": TableSpec(
        "driverstandings", "driver_standings", "StandingsTable", ("DriverStandings",),
        DRIVER_STANDING_COLUMNS,
        ("season", "round", "driver_id"),
    ),
    "constructorstandings": TableSpec(
        "constructorstandings", "constructor_standings", "StandingsTable", ("ConstructorStandings",),
        CONSTRUCTOR_STANDING_COLUMNS,
        ("season", "round", "constructor_id"),
    ),
}

# Categories requested once per season, and once per round.
SEASON_CATEGORIES = ("results", "sprint", "qualifying", "driverstandings", "constructorstandings")
ROUND_CATEGORIES = ("pitstops", "laps")

# Envelope list of each table kind, and the payload lists a race or standings entry can carry.
ENVELOPE_LISTS = {"RaceTable": "Races", "StandingsTable": "StandingsLists"}
PAYLOAD_LISTS = (
    "Results",
    "SprintResults",
    "QualifyingResults",
    "PitStops",
    "Laps",
    "DriverStandings",
    "ConstructorStandings",
)

# Expected top-level field names of a leaf record per category.
EXPECTED_RECORD_KEYS = {
    "results": ("number", "position", "positionText", "points", "Driver", "Constructor",
                "grid", "laps", "status", "Time", "FastestLap"),
    "sprint": ("number", "position", "positionText", "points", "Driver", "Constructor",
               "grid", "laps", "status", "Time", "FastestLap"),
    "qualifying": ("number", "position", "Driver", "Constructor", "Q1", "Q2", "Q3"),
    "pitstops": ("driverId", "lap", "stop", "time", "duration"),
    "laps": ("driverId", "position", "time"),
    "driverstandings": ("position", "positionText", "points", "wins", "Driver", "Constructors"),
    "constructorstandings": ("position", "positionText", "points", "wins", "Constructor"),
}

# Source tables the warehouse reads, and the lookups.
SOURCE_TABLES = (
    "race_calendar",
    "race_results",
    "sprint_results",
    "qualifying_results",
    "pit_stops",
    "lap_timings",
    "driver_standings",
    "constructor_standings",
)
LOOKUP_TABLES = ("constructor_aliases", "country_regions", "status_categories")


def spec_for_table(source_table: str) -> TableSpec:
    for spec in TABLE_SPECS.values():
        if spec.source_table == source_table:
            return spec
    raise KeyError(source_table)

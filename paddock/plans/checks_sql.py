"""Expected results as SQL (DuckDB dialect) for the source-table checks and audits."""

from paddock.schemas import SOURCE_TABLES

_NOT_NULL = {
    "race_calendar": ["season", "round", "date"],
    "race_results": ["season", "round"],
    "sprint_results": ["season", "round"],
    "qualifying_results": ["season", "round"],
    "pit_stops": ["season", "round"],
    "lap_timings": ["season", "round", "Circuit_circuitId", "date"],
    "driver_standings": ["season", "round", "DriverStandings_Driver_driverId"],
    "constructor_standings": ["season", "round", "ConstructorStandings_Constructor_constructorId"],
}

SOURCE_NOT_NULL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
    for t, cols in _NOT_NULL.items()
    for c in cols
)

COUNTRY_LOOKUP_MISSES_SQL = """
SELECT Circuit_Location_country AS country, count(*) AS rows
FROM race_calendar
WHERE Circuit_Location_country IS NOT NULL
  AND Circuit_Location_country NOT IN (SELECT country FROM country_regions)
GROUP BY 1
"""

STATUS_LOOKUP_MISSES_SQL = """
SELECT 'race_results' AS table_name, Results_status AS status, count(*) AS rows
FROM race_results
WHERE Results_status IS NOT NULL AND Results_status NOT IN (SELECT status FROM status_categories)
GROUP BY 2
UNION ALL
SELECT 'sprint_results', SprintResults_status, count(*)
FROM sprint_results
WHERE SprintResults_status IS NOT NULL AND SprintResults_status NOT IN (SELECT status FROM status_categories)
GROUP BY 2
"""

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
        for t in SOURCE_TABLES
    ]
    + [
        "SELECT 'api_pages', (SELECT count(*) FROM api_pages), "
        "(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (page_id, fetched_at) FROM api_pages)), "
        "(SELECT count(*) FROM api_pages) - "
        "(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (page_id, fetched_at) FROM api_pages))"
    ]
)

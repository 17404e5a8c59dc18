"""Expected results as SQL (DuckDB dialect) for the ingest planning queries at their default parameters.

Each constant states what the matching function of ``paddock.plans.ingest``
returns for the default day (2026-12-10) and lookback (5 days).
"""

SCHEDULE_FRESHNESS_SQL = """
SELECT max(date) AS last_date, coalesce(max(date) <= DATE '2026-12-10', true) AS stale
FROM race_calendar
"""

LOOKBACK_RACES_SQL = """
SELECT season, round, raceName, Circuit_circuitId, date
FROM race_calendar
WHERE date BETWEEN DATE '2026-12-05' AND DATE '2026-12-10'
"""

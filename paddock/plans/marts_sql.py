"""Expected results as SQL (DuckDB dialect) for the calendar-based models.

Each constant states what the matching model returns, over the source tables
registered as views under their table names.
"""

DIM_SCHEDULE_SQL = """
SELECT DISTINCT
  CAST(season AS VARCHAR) || '_' || CAST(round AS VARCHAR) || '_' || Circuit_circuitId AS schedule_id,
  CAST(season AS VARCHAR) || '_' || CAST(round AS VARCHAR) AS season_round,
  season, round, Circuit_circuitId AS circuit_id, date
FROM race_calendar
"""

DIM_SEASONS_SQL = "SELECT DISTINCT season FROM race_calendar"

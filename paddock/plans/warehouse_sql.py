"""Expected results as SQL (DuckDB dialect) for the page-fed warehouse queries.

An independent statement of what the flatten, landing, staging,
intermediate and mart queries return, written as SQL over the source tables
(registered as views under their names) with DuckDB's JSON functions. The
SQL is generated once, at import, from the declared table specs, and
tests compare each query with it.
"""

from __future__ import annotations

from paddock.plans.analytics_sql import duration_seconds_sql
from paddock.schemas import TABLE_SPECS

# Fields found in the fetched pages beyond the declared ones, per category.
EXTRA_FIELDS = {"results": ["Results_penaltySeconds"]}

_NUMERIC = r"'^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _source_alias(category: str, flat: str) -> tuple[str, str]:
    """Which unnested object holds a flat column, and the JSON path inside it."""
    if category == "laps" and flat.startswith("Laps_Timings_"):
        return "t", flat[len("Laps_Timings_"):]
    if category == "laps" and flat.startswith("Laps_"):
        return "l", flat[len("Laps_"):]
    if category == "driverstandings" and flat.startswith("DriverStandings_Constructors_"):
        return "c", flat[len("DriverStandings_Constructors_"):]
    payload = TABLE_SPECS[category].payload_path[0] + "_"
    if flat.startswith(payload):
        return "x", flat[len(payload):]
    return "r", flat


def _text_expr(category: str, flat: str) -> str:
    alias, rest = _source_alias(category, flat)
    return f"json_extract_string({alias}, '$.{rest.replace('_', '.')}')"


def _from_clause(category: str) -> str:
    spec = TABLE_SPECS[category]
    table = "RaceTable" if spec.envelope == "RaceTable" else "StandingsTable"
    entries = "Races" if table == "RaceTable" else "StandingsLists"
    only = (
        f"json_extract(j, '$.MRData.{table}') IS NOT NULL"
        if table == "RaceTable"
        else "json_extract(j, '$.MRData.RaceTable') IS NULL AND json_extract(j, '$.MRData.StandingsTable') IS NOT NULL"
    )
    parts = [
        f"SELECT page_id AS _page_id, fetched_at AS _fetched_at, CAST(body AS JSON) AS j FROM api_pages "
        f"WHERE category = '{category}' AND http_status = 200 AND json_valid(body)",
        f"SELECT _page_id, _fetched_at, unnest(CAST(json_extract(j, '$.MRData.{table}.{entries}') AS JSON[])) AS r "
        f"FROM p0 WHERE {only}",
    ]
    if category == "laps":
        parts.append(
            "SELECT _page_id, _fetched_at, r, unnest(CAST(json_extract(r, '$.Laps') AS JSON[])) AS l FROM p1"
        )
        parts.append(
            "SELECT _page_id, _fetched_at, r, l, unnest(CAST(json_extract(l, '$.Timings') AS JSON[])) AS t FROM p2"
        )
    else:
        payload = spec.payload_path[0]
        parts.append(
            f"SELECT _page_id, _fetched_at, r, unnest(CAST(json_extract(r, '$.{payload}') AS JSON[])) AS x FROM p1"
        )
        if category == "driverstandings":
            cl = "CAST(json_extract(x, '$.Constructors') AS JSON[])"
            parts.append(
                f"SELECT _page_id, _fetched_at, r, x, "
                f"unnest(CASE WHEN {cl} IS NULL OR len({cl}) = 0 THEN [NULL::JSON] ELSE {cl} END) AS c FROM p2"
            )
    return parts


def flat_ctes(category: str, prefix: str) -> str:
    """CTEs ending in ``{prefix}_flat``: one all-text row per leaf record, with page id and fetch time."""
    steps = _from_clause(category)
    ctes = []
    for i, sql in enumerate(steps):
        sql = sql.replace(" FROM p0", f" FROM {prefix}_p0").replace(" FROM p1", f" FROM {prefix}_p1")
        sql = sql.replace(" FROM p2", f" FROM {prefix}_p2")
        ctes.append(f"{prefix}_p{i} AS ({sql})")
    last = f"{prefix}_p{len(steps) - 1}"
    cols = [f"{_text_expr(category, n)} AS {n}" for n in TABLE_SPECS[category].flat_names]
    cols += [f"{_text_expr(category, n)} AS {n}" for n in EXTRA_FIELDS.get(category, [])]
    ctes.append(f"{prefix}_flat AS (SELECT {', '.join(cols)}, _page_id, _fetched_at FROM {last})")
    return ",\n".join(ctes)


def typed_sql(expr: str, type_name: str) -> str:
    if type_name == "bigint":
        d = f"TRY_CAST(trim({expr}) AS DECIMAL(38,9))"
        return (
            f"(CASE WHEN regexp_matches({expr}, {_NUMERIC}) AND {d} = floor({d}) "
            f"THEN TRY_CAST({d} AS BIGINT) END)"
        )
    if type_name == "double":
        return f"(CASE WHEN regexp_matches({expr}, {_NUMERIC}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
    if type_name == "date":
        return f"CAST(TRY_STRPTIME({expr}, '%Y-%m-%d') AS DATE)"
    return expr


def landing_ctes(category: str, prefix: str) -> str:
    """CTEs ending in ``{prefix}_landing``: typed declared columns, extras as text, fetch time."""
    cols = [f"{typed_sql(n, t)} AS {n}" for n, t, _ in TABLE_SPECS[category].columns]
    cols += EXTRA_FIELDS.get(category, [])
    return flat_ctes(category, prefix) + (
        f",\n{prefix}_landing AS (SELECT {', '.join(cols)}, _page_id, _fetched_at FROM {prefix}_flat)"
    )


def staged_ctes(category: str, name: str) -> str:
    """CTEs ending in ``{name}``: source history renamed, merged with the latest batch by key."""
    spec = TABLE_SPECS[category]
    keys = spec.upsert_key
    renamed = ", ".join(f"{flat} AS {staged}" for flat, _, staged in spec.columns)
    staged_cols = ", ".join(spec.staged_names)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    match = " AND ".join(f"u.{k} = h.{k}" for k in keys)
    return landing_ctes(category, name + "_b") + f""",
{name}_batch AS (SELECT {renamed}, CAST(_fetched_at AS DATE) AS _day FROM {name}_b_landing),
{name}_used AS (
  SELECT {staged_cols} FROM (
    SELECT *, max(_day) OVER (PARTITION BY {', '.join(keys)}) AS _max_day FROM {name}_batch
  ) b WHERE ({any_null}) OR _day = _max_day
),
{name}_hist AS (SELECT {renamed} FROM {spec.source_table}),
{name} AS (
  SELECT * FROM {name}_hist h WHERE NOT EXISTS (SELECT 1 FROM {name}_used u WHERE {match})
  UNION ALL SELECT * FROM {name}_used
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FLATTEN_SQL = {
    c: _with(flat_ctes(c, "q")) + "SELECT * EXCLUDE (_page_id, _fetched_at) FROM q_flat" for c in TABLE_SPECS
}
LANDING_SQL = {
    c: _with(landing_ctes(c, "q")) + "SELECT * EXCLUDE (_page_id, _fetched_at) FROM q_landing" for c in TABLE_SPECS
}
STAGED_SQL = {c: _with(staged_ctes(c, "stg")) + "SELECT * FROM stg" for c in TABLE_SPECS}

DIM_RACE_STATUS_SQL = _with(staged_ctes("results", "stg_results")) + (
    "SELECT s.status, k.category FROM (SELECT DISTINCT race_status AS status FROM stg_results) s "
    "LEFT JOIN status_categories k ON s.status = k.status"
)

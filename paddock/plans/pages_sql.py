"""Expected results as SQL (DuckDB dialect) for the page envelope queries.

Independent statements, with DuckDB's JSON functions, of what
``page_metadata``, ``drop_empty_pages``, ``page_offsets``,
``envelope_unwrap`` and ``page_schema_drift`` return over the fetched pages
(registered as a view named ``api_pages``).
"""

from __future__ import annotations

from paddock.plans.warehouse_sql import typed_sql
from paddock.schemas import EXPECTED_RECORD_KEYS, PAYLOAD_LISTS, TABLE_SPECS

_USABLE = "SELECT *, CAST(body AS JSON) AS j FROM api_pages WHERE http_status = 200 AND json_valid(body)"


def _int(expr: str) -> str:
    return typed_sql(expr, "bigint")


PAGE_METADATA_SQL = f"""
SELECT page_id,
       json_extract_string(j, '$.MRData.series') AS series,
       json_extract_string(j, '$.MRData.url') AS url,
       {_int("json_extract_string(j, '$.MRData.limit')")} AS "limit",
       {_int("json_extract_string(j, '$.MRData.offset')")} AS "offset",
       {_int("json_extract_string(j, '$.MRData.total')")} AS total
FROM ({_USABLE}) p
"""

DROP_EMPTY_PAGES_SQL = f"""
SELECT page_id, category, {_int("json_extract_string(j, '$.MRData.total')")} AS total
FROM ({_USABLE}) p
WHERE coalesce(json_extract_string(j, '$.MRData.total') <> '0', true)
"""

PAGE_OFFSETS_SQL = f"""
WITH f AS (
  SELECT request_url, fetched_at,
         {_int("json_extract_string(j, '$.MRData.limit')")} AS l,
         {_int("json_extract_string(j, '$.MRData.total')")} AS t
  FROM ({_USABLE}) p WHERE page_offset = 0
),
latest AS (
  SELECT request_url, arg_max(struct_pack(l := l, t := t), struct_pack(a := fetched_at, l := l, t := t)) AS lt
  FROM f WHERE l IS NOT NULL AND t IS NOT NULL AND l > 0 GROUP BY 1
),
offsets AS (
  SELECT request_url, lt.l AS l, unnest(generate_series(lt.l, lt.t - 1, lt.l)) AS n FROM latest WHERE lt.t > lt.l
)
SELECT request_url, n AS page_offset,
       request_url || '?limit=' || CAST(l AS VARCHAR) || '&offset=' || CAST(n AS VARCHAR) AS follow_url
FROM offsets
"""


def _leaf_count(e: str) -> str:
    sizes = []
    for name in PAYLOAD_LISTS:
        if name == "Laps":
            sizes.append(
                f"list_sum(list_transform(CAST(json_extract({e}, '$.Laps') AS JSON[]), "
                f"lambda x: coalesce(json_array_length(x, '$.Timings'), 0)))"
            )
        else:
            sizes.append(f"json_array_length({e}, '$.{name}')")
    return f"coalesce({', '.join(sizes)}, 0)"


ENVELOPE_UNWRAP_SQL = f"""
WITH p AS ({_USABLE}),
e AS (
  SELECT page_id, unnest(CAST(
    CASE WHEN json_extract(j, '$.MRData.RaceTable') IS NOT NULL
         THEN json_extract(j, '$.MRData.RaceTable.Races')
         ELSE json_extract(j, '$.MRData.StandingsTable.StandingsLists') END AS JSON[])) AS e
  FROM p
)
SELECT page_id,
       {_int("json_extract_string(e, '$.season')")} AS season,
       {_int("json_extract_string(e, '$.round')")} AS round,
       CAST({_leaf_count("e")} AS BIGINT) AS leaf_records
FROM e
"""


def _records(category: str) -> str:
    path = TABLE_SPECS[category].payload_path
    entries = (
        "CASE WHEN json_extract(j, '$.MRData.RaceTable') IS NOT NULL THEN json_extract(j, '$.MRData.RaceTable.Races') "
        "ELSE json_extract(j, '$.MRData.StandingsTable.StandingsLists') END"
    )
    sql = f"SELECT unnest(CAST({entries} AS JSON[])) AS r0 FROM ({_USABLE}) p WHERE category = '{category}'"
    for i, step in enumerate(path):
        sql = f"SELECT unnest(CAST(json_extract(r{i}, '$.{step}') AS JSON[])) AS r{i + 1} FROM ({sql}) s{i}"
    last = f"r{len(path)}"
    expected = "[" + ", ".join(f"'{k}'" for k in EXPECTED_RECORD_KEYS[category]) + "]"
    return (
        f"SELECT '{category}' AS category, "
        f"array_to_string(list_sort(list_filter({expected}, lambda k: NOT list_contains(json_keys({last}), k))), ',') "
        f"AS missing, "
        f"array_to_string(list_sort(list_filter(json_keys({last}), lambda k: NOT list_contains({expected}, k))), ',') "
        f"AS unexpected FROM ({sql}) recs"
    )


PAGE_SCHEMA_DRIFT_SQL = (
    "SELECT category, missing, unexpected, count(*) AS n FROM (\n"
    + "\nUNION ALL\n".join(_records(c) for c in EXPECTED_RECORD_KEYS)
    + "\n) d WHERE missing <> '' OR unexpected <> '' GROUP BY ALL"
)

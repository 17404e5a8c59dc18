"""Fetched API pages: validity, envelope fields, paging and flattening.

A fetched page is one row of a pages table: ``page_id, category, season,
round, request_url, page_offset, http_status, fetched_at, body`` where body is
the JSON response text (NULL when the fetch failed).

A page is *usable* when its status is 200 and its body is valid JSON. Bodies
are parsed once into Spark's VARIANT type (``try_parse_json``), which both
validates them and lets envelope fields be read without declaring a schema.
For flattening, a category's record schema is discovered with one
``schema_of_variant_agg`` aggregation (a partial aggregate, so it costs one
pass and a tiny result) and the bodies are then parsed with ``from_json``
using that schema with every leaf typed as text, which keeps each JSON text
exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from paddock.functions.casting import text_to_long
from paddock.operators.nested import (
    follow_path,
    merge_spellings,
    part_spellings,
    recursive_flatten,
    schema_from_variant_ddl,
)
from paddock.schemas import TABLE_SPECS, ENVELOPE_LISTS, EXPECTED_RECORD_KEYS, PAYLOAD_LISTS

# Provenance columns carried from a page onto every record flattened from it.
PAGE_ID = "_page_id"
FETCHED_AT = "_fetched_at"
PROVENANCE = (PAGE_ID, FETCHED_AT)

_JSON = "_json"
_END_MARK = "end of body"


def _vget(v: Column, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_name)


def with_json(pages: DataFrame) -> DataFrame:
    """Add ``_json``: the body parsed as VARIANT, NULL when absent or not valid JSON.

    The parser ignores what follows the first value. So the body is parsed as
    the first element of a list that ends in a mark: the mark comes second only
    if the body is one whole value. Repeated keys are valid; the last one counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END_MARK}"]')))
    parsed = pages.withColumn(_JSON, marked)
    whole = _vget(F.col(_JSON), "$[1]", "string") == _END_MARK
    return parsed.withColumn(_JSON, F.when(whole, _vget(F.col(_JSON), "$[0]")))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages with status 200 whose body is valid JSON, with the parsed ``_json`` column."""
    parsed = with_json(pages.where(F.col("http_status") == 200))
    return parsed.where(F.col(_JSON).isNotNull())


def _has_table(v: Column) -> Column:
    return _vget(v, "$.MRData.RaceTable").isNotNull() | _vget(v, "$.MRData.StandingsTable").isNotNull()


def page_rejections(pages: DataFrame) -> DataFrame:
    """Every page with ``rejected`` and ``reason``: 'status', 'json', 'shape' or NULL when usable."""
    parsed = with_json(pages)
    v = F.col(_JSON)
    reason = (
        F.when((F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("body").isNull(), "status")
        .when(v.isNull(), "json")
        .when(~_has_table(v), "shape")
    )
    return parsed.withColumn("reason", reason).withColumn("rejected", F.col("reason").isNotNull())


# ---------------------------------------------------------------- envelope fields


def page_metadata(pages: DataFrame) -> DataFrame:
    """Paging envelope of every usable page: series, url, limit, offset and total."""
    v = F.col(_JSON)
    return usable_pages(pages).select(
        "page_id",
        _vget(v, "$.MRData.series", "string").alias("series"),
        _vget(v, "$.MRData.url", "string").alias("url"),
        text_to_long(_vget(v, "$.MRData.limit", "string")).alias("limit"),
        text_to_long(_vget(v, "$.MRData.offset", "string")).alias("offset"),
        text_to_long(_vget(v, "$.MRData.total", "string")).alias("total"),
    )


def drop_empty_pages(pages: DataFrame) -> DataFrame:
    """Usable pages except those whose ``MRData.total`` text is exactly '0'."""
    v = F.col(_JSON)
    total_text = _vget(v, "$.MRData.total", "string")
    kept = usable_pages(pages).where(F.coalesce(total_text != "0", F.lit(True)))
    return kept.select("page_id", "category", text_to_long(total_text).alias("total"))


def page_offsets(pages: DataFrame) -> DataFrame:
    """Follow-up offsets ``L, 2L, ... < T`` and their URLs after each fetched first page.

    For a URL fetched more than once, the latest fetch with a valid limit and
    total decides.
    """
    v = F.col(_JSON)
    firsts = usable_pages(pages).where(F.col("page_offset") == 0).select(
        "request_url",
        "fetched_at",
        text_to_long(_vget(v, "$.MRData.limit", "string")).alias("L"),
        text_to_long(_vget(v, "$.MRData.total", "string")).alias("T"),
    ).where(F.col("L").isNotNull() & F.col("T").isNotNull() & (F.col("L") > 0))
    latest = firsts.groupBy("request_url").agg(
        F.max_by(F.struct("L", "T"), F.struct("fetched_at", "L", "T")).alias("lt")
    )
    L, T = F.col("lt.L"), F.col("lt.T")
    offsets = latest.select(
        "request_url",
        L.alias("L"),
        F.explode(F.when(T > L, F.sequence(L, T - 1, L)).otherwise(F.array().cast("array<bigint>"))).alias(
            "page_offset"
        ),
    )
    return offsets.select(
        "request_url",
        "page_offset",
        F.concat(
            F.col("request_url"), F.lit("?limit="), F.col("L").cast("string"),
            F.lit("&offset="), F.col("page_offset").cast("string"),
        ).alias("follow_url"),
    )


def _entry_records(entry: Column) -> Column:
    """Number of leaf records in a race or standings entry (lap timings for laps)."""
    sizes = []
    for name in PAYLOAD_LISTS:
        items = _vget(entry, f"$.{name}", "array<variant>")
        if name == "Laps":
            sizes.append(
                F.aggregate(
                    F.transform(
                        items,
                        lambda lap: F.coalesce(F.size(_vget(lap, "$.Timings", "array<variant>")), F.lit(0)),
                    ),
                    F.lit(0),
                    lambda acc, n: acc + n,
                )
            )
        else:
            sizes.append(F.size(items))
    return F.coalesce(*sizes, F.lit(0)).cast("bigint")


def page_entries(page: Column) -> Column:
    """The race or standings entries of a page body (VARIANT) as an array of VARIANT."""
    races = _vget(page, "$.MRData.RaceTable.Races", "array<variant>")
    standings = _vget(page, "$.MRData.StandingsTable.StandingsLists", "array<variant>")
    return F.when(_vget(page, "$.MRData.RaceTable").isNotNull(), races).otherwise(standings)


def page_leaf_records(page: Column) -> Column:
    """Leaf records of a page body (VARIANT): payload elements, lap timings for laps."""
    return F.aggregate(
        F.transform(F.coalesce(page_entries(page), F.array().cast("array<variant>")), _entry_records),
        F.lit(0).cast("bigint"),
        lambda acc, n: acc + n,
    )


def envelope_entries(pages: DataFrame) -> DataFrame:
    """One row per race or standings entry of each usable page.

    ``RaceTable.Races`` when the page holds a race table, else
    ``StandingsTable.StandingsLists``. ``entry`` is the element as VARIANT.
    """
    v = F.col(_JSON)
    races = _vget(v, "$.MRData.RaceTable.Races", "array<variant>")
    standings = _vget(v, "$.MRData.StandingsTable.StandingsLists", "array<variant>")
    has_races = _vget(v, "$.MRData.RaceTable").isNotNull()
    entries = F.when(has_races, races).otherwise(standings)
    return usable_pages(pages).select(
        "page_id", "category", "season", "fetched_at", F.explode(entries).alias("entry")
    )


def envelope_unwrap(pages: DataFrame) -> DataFrame:
    """Each entry's own season and round (integral or NULL) and its leaf record count."""
    e = F.col("entry")
    return envelope_entries(pages).select(
        "page_id",
        text_to_long(_vget(e, "$.season", "string")).alias("season"),
        text_to_long(_vget(e, "$.round", "string")).alias("round"),
        _entry_records(e).alias("leaf_records"),
    )


def page_record_counts(pages: DataFrame) -> DataFrame:
    """Leaf records per usable page (payload elements; lap timings for laps)."""
    return envelope_entries(pages).groupBy("page_id").agg(
        F.sum(_entry_records(F.col("entry"))).alias("records")
    )


# ---------------------------------------------------------------- leaf records and drift


def leaf_records(pages: DataFrame) -> DataFrame:
    """One row per leaf record (as VARIANT ``record``) of every usable page, with its ``category``.

    Each row follows its own category's path, so all categories take one pass.
    """

    def listed(parent: Column, path: tuple[str, ...]) -> Column:
        items = F.coalesce(_vget(parent, f"$.{path[0]}", "array<variant>"), F.array().cast("array<variant>"))
        return F.flatten(F.transform(items, lambda item: listed(item, path[1:]))) if path[1:] else items

    records = F
    for category, spec in TABLE_SPECS.items():
        records = records.when(F.col("category") == category, listed(F.col("entry"), spec.payload_path))
    return envelope_entries(pages).select("category", "page_id", F.explode(records).alias("record"))


def page_schema_drift(pages: DataFrame) -> DataFrame:
    """Count leaf records whose top-level field names differ from the expected ones."""
    expected = F
    for category, names in EXPECTED_RECORD_KEYS.items():
        expected = expected.when(F.col("category") == category, F.array(*map(F.lit, names)))
    named = leaf_records(pages).select(
        "category", expected.alias("expected"), F.map_keys(_vget(F.col("record"), "$", "map<string,variant>")).alias("names")
    )
    return (
        named.select(
            "category",
            F.array_join(F.array_sort(F.array_except("expected", "names")), ",").alias("missing"),
            F.array_join(F.array_sort(F.array_except("names", "expected")), ",").alias("unexpected"),
        )
        .where((F.col("missing") != "") | (F.col("unexpected") != ""))
        .groupBy("category", "missing", "unexpected")
        .agg(F.count("*").alias("n"))
    )


# ---------------------------------------------------------------- flattening


def _as_struct(ddl: str | None) -> StructType | None:
    if not ddl:
        return None
    schema = schema_from_variant_ddl(ddl)
    return schema if isinstance(schema, StructType) else None


def discover_category_schemas(pages: DataFrame) -> dict[str, StructType | None]:
    """Merged body schema of every category's usable pages, in one grouped aggregation.

    Returns one small schema per category (a handful of rows reach the
    driver); reused for the same unchanged input within the application.
    """

    def discover():
        rows = (
            usable_pages(pages)
            .groupBy("category")
            .agg(F.schema_of_variant_agg(F.col(_JSON)).alias("s"))
            .collect()
        )
        return {r["category"]: _as_struct(r["s"]) for r in rows}

    return discover()


def discover_page_schema(usable: DataFrame) -> StructType | None:
    """Merged schema of all usable bodies, leaves as text; None when there are none.

    The discovery is one aggregation; its result is reused for the same
    unchanged input within the application.
    """

    def discover():
        return _as_struct(usable.agg(F.schema_of_variant_agg(F.col(_JSON)).alias("s")).first()["s"])

    return discover()


def _entry_frames(parsed: DataFrame, schema: StructType) -> list[DataFrame]:
    mrdata = schema["MRData"].dataType if "MRData" in schema.fieldNames() else None
    if not isinstance(mrdata, StructType):
        return []
    frames = []
    race_present = "RaceTable" in mrdata.fieldNames()
    for table, list_name in ENVELOPE_LISTS.items():
        if table not in mrdata.fieldNames():
            continue
        tt = mrdata[table].dataType
        if not isinstance(tt, StructType) or list_name not in tt.fieldNames():
            continue
        if not isinstance(tt[list_name].dataType, ArrayType):
            continue
        src = F.col(f"_page.MRData.{table}")
        rows = parsed.where(src.isNotNull())
        if table == "StandingsTable" and race_present:
            rows = rows.where(F.col("_page.MRData.RaceTable").isNull())
        entries = rows.select(*PROVENANCE, F.explode(F.col(f"_page.MRData.{table}.{list_name}")).alias("_entry"))
        elem = entries.schema["_entry"].dataType
        if isinstance(elem, StructType):
            entries = entries.select(*PROVENANCE, "_entry.*")
        frames.append(entries)
    return frames


def flatten_page_records(
    pages: DataFrame,
    payload_path: tuple[str, ...],
    declared: list[str],
    schema: StructType | None = None,
    discover: bool = True,
    by_spelling: bool = False,
) -> DataFrame:
    """One flat all-text row per leaf record of the usable pages.

    Leaf records are the envelope entries followed down ``payload_path``
    (empty: the entries themselves). Column names join the JSON path below the
    envelope entry with ``_``. Declared columns come first in order (NULL when
    no page has them), then any further fields found, sorted; ``_page_id`` and
    ``_fetched_at`` trail as provenance. ``schema`` is the body schema when
    already known; otherwise it is discovered from the pages. Fields whose
    names differ only in case share a column; with ``by_spelling`` each keeps
    its own (see :func:`paddock.operators.nested.part_spellings`).
    """
    usable = usable_pages(pages).select(
        F.col("page_id").alias(PAGE_ID), F.col("fetched_at").alias(FETCHED_AT), "body", _JSON
    )
    if schema is None and discover:
        schema = discover_page_schema(usable)
    flat = None
    if schema is not None:
        parsed = usable.select(*PROVENANCE, F.from_json("body", schema).cast(part_spellings(schema)).alias("_page"))
        for entries in _entry_frames(parsed, schema):
            records = follow_path(entries, payload_path, keep=PROVENANCE)
            if records is None:
                continue
            piece = recursive_flatten(records, outer=True, keep=PROVENANCE)
            flat = piece if flat is None else flat.unionByName(piece, allowMissingColumns=True)
    if flat is None:
        ddl = ", ".join([f"`{n}` string" for n in declared] + [f"{PAGE_ID} bigint", f"{FETCHED_AT} timestamp_ntz"])
        return pages.sparkSession.createDataFrame([], ddl)
    if not by_spelling:
        flat = merge_spellings(flat, declared)
    present = set(flat.columns)
    extras = sorted(c for c in present if c not in declared and c not in PROVENANCE)
    cols = [
        (F.col(f"`{n}`").cast("string") if n in present else F.lit(None).cast("string")).alias(n)
        for n in declared
    ]
    cols += [F.col(f"`{n}`").cast("string").alias(n) for n in extras]
    return flat.select(*cols, *PROVENANCE)


def flatten_category_pages(
    pages: DataFrame,
    category: str,
    by_spelling: bool = False,
    schemas: dict[str, StructType | None] | None = None,
) -> DataFrame:
    """One flat all-text row per leaf record of a category's usable pages (see ``flatten_page_records``).

    ``schemas`` are those of :func:`discover_category_schemas`, if known.
    """
    spec = TABLE_SPECS[category]
    own = pages.where(F.col("category") == category)
    return flatten_page_records(
        own,
        spec.payload_path,
        spec.flat_names,
        schema=(discover_category_schemas(own) if schemas is None else schemas).get(category),
        discover=False,
        by_spelling=by_spelling,
    )

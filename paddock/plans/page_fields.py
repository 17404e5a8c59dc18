"""The type of every field that fetched pages hold, from the values themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casting import text_to_date, text_to_double, text_to_long
from paddock.operators.nested import spelled_name
from paddock.plans.landing import sorted_pages
from paddock.schemas import TABLE_SPECS
from paddock.sources.pages import PROVENANCE, discover_category_schemas, flatten_category_pages
from paddock.sources.tables import SourceTables

KINDS = ("integers", "decimals", "dates", "texts")


def field_kinds(flat: DataFrame) -> DataFrame:
    """How many values of each column of a flat text table are integers, decimals, dates and other texts.

    One row per column with any text, ``field``; empty texts are no values.
    The counts add up over tasks and tables, so a field's type can be told
    from them without looking at its values again.
    """
    columns = [c for c in flat.columns if c not in PROVENANCE]
    cells = F.array(*[F.struct(F.lit(spelled_name(c)).alias("field"), F.col(f"`{c}`").alias("text")) for c in columns])
    text = F.col("cell.text")
    kind = (
        F.when(text == "", None)
        .when(text_to_long(text).isNotNull(), "integers")
        .when(text_to_double(text).isNotNull(), "decimals")
        .when(text_to_date(text).isNotNull(), "dates")
        .otherwise("texts")
    )
    found = flat.select(F.explode(cells).alias("cell")).where(text.isNotNull()).select("cell.field", kind.alias("kind"))
    return found.groupBy("field").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])


def page_field_types(pages: DataFrame) -> DataFrame:
    """Every category's fields, in the pages' own spelling, with the narrowest type that fits all values.

    ``integers``, ``decimals``, ``dates`` and ``texts`` count the values that decide it.
    """
    usable = sorted_pages(pages).where("NOT rejected")
    schemas = discover_category_schemas(usable)
    counted = []
    for category in TABLE_SPECS:
        flat = flatten_category_pages(usable, category, by_spelling=True, schemas=schemas)
        counted.append(field_kinds(flat).withColumn("category", F.lit(category)))
    integers, decimals, dates, texts = map(F.col, KINDS)
    numbers = integers + decimals
    narrowest = (
        F.when(numbers + dates + texts == 0, None)
        .when(decimals + dates + texts == 0, "bigint")
        .when(dates + texts == 0, "double")
        .when(numbers + texts == 0, "date")
        .otherwise("string")
    )
    return reduce(DataFrame.unionByName, counted).select("category", "field", narrowest.alias("type"), *KINDS)


def page_field_types_job(spark: SparkSession, root: str) -> DataFrame:
    return page_field_types(SourceTables(spark, root).api_pages)

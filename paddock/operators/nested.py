"""Schema-driven flattening of nested API records.

API pages nest records in lists of objects (races, their results, each
result's driver ...). Flattening turns that into one flat row per leaf record
with columns named by the JSON path joined with ``_``:

- ``struct_flatten``: replace each struct column ``c`` in place by
  ``{prefix}c_{field}`` columns;
- ``list_explode``: explode the list columns of a pass together, by position
  (sibling lists are zipped, never crossed; unequal lengths raise);
- ``recursive_flatten``: repeat both until the frame is flat. Struct and list
  columns are chosen before each pass, so a list uncovered by flattening a
  struct waits for the next pass.

All of it is a chain of ``Project`` and ``Generate`` nodes planned from the
schema, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def all_leaves_as_string(data_type: DataType) -> DataType:
    """The same nesting with every leaf (and every variant) typed as string."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, all_leaves_as_string(f.dataType), True) for f in data_type.fields]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(all_leaves_as_string(data_type.elementType), True)
    if isinstance(data_type, MapType):
        return MapType(StringType(), all_leaves_as_string(data_type.valueType), True)
    return StringType()


def schema_from_variant_ddl(ddl: str) -> DataType:
    """Parse a ``schema_of_variant_agg`` result into a Spark type with string leaves."""
    text = ddl.replace("OBJECT<", "STRUCT<")
    return all_leaves_as_string(DataType.fromDDL(text))


#: Follows the names of fields that an object has in several spellings.
_SPELLING = "\u0000"


def part_spellings(data_type: DataType) -> DataType:
    """The same nesting, in which fields whose names differ only in case can be told apart.

    Spark finds columns whatever their case, so a second spelling gets a mark
    after its name. Cast a column to this type to rename its fields by position.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(part_spellings(data_type.elementType), True)
    if not isinstance(data_type, StructType):
        return data_type
    seen: dict[str, int] = {}
    fields = []
    for f in data_type.fields:
        earlier = seen[f.name.lower()] = seen.get(f.name.lower(), -1) + 1
        fields.append(StructField(f.name + _SPELLING * earlier, part_spellings(f.dataType), True))
    return StructType(fields)


def spelled_name(name: str) -> str:
    """A flattened column's name as its fields were spelled."""
    return name.replace(_SPELLING, "")


def merge_spellings(df: DataFrame, declared: Sequence[str] = ()) -> DataFrame:
    """One column for all flattened columns whose names differ only in case, with the first value that isn't NULL.

    It has the name among ``declared`` that fits, else its first spelling's.
    """
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(spelled_name(c).lower(), []).append(c)
    names = {n.lower(): n for n in declared}
    return df.select(
        *[
            F.coalesce(*[F.col(_q(c)) for c in same]).alias(names.get(low, spelled_name(same[0])))
            for low, same in groups.items()
        ]
    )


def _check_collisions(names: Iterable[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen:
            raise ValueError(f"flattened column name collides (ignoring case): {n!r}")
        seen[low] = n


def struct_flatten(df: DataFrame, prefix: str = "", keep: Sequence[str] = ()) -> DataFrame:
    """Replace every struct column ``c`` (except ``keep``), in place, by ``{prefix}c_{field}``."""
    cols = []
    names = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType) and f.name not in keep:
            for sub in f.dataType.fields:
                new = f"{prefix}{f.name}_{sub.name}"
                cols.append(F.col(_q(f.name)).getField(sub.name).alias(new))
                names.append(new)
        else:
            cols.append(F.col(_q(f.name)))
            names.append(f.name)
    _check_collisions(names)
    return df.select(*cols)


def list_explode(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    outer: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode list columns together, by position.

    With ``outer``, an empty or NULL list keeps its row with NULL (as a
    leaf-record explode would not). Several sibling lists are zipped; lists of
    unequal length raise an error at runtime rather than multiplying rows.
    """
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType) and f.name not in keep
        ]
    columns = list(columns)
    if not columns:
        return df
    others = [F.col(_q(c)) for c in df.columns if c not in columns]
    if len(columns) == 1:
        c = columns[0]
        gen = F.explode_outer(F.col(_q(c))) if outer else F.explode(F.col(_q(c)))
        exploded = df.select(*others, gen.alias(c))
        return exploded.select(*[_q(n) for n in df.columns])
    sizes = [F.coalesce(F.size(F.col(_q(c))), F.lit(0)) for c in columns]
    same = None
    for s in sizes[1:]:
        cond = s == sizes[0]
        same = cond if same is None else same & cond
    guarded = F.when(
        same,
        F.arrays_zip(*[F.col(_q(c)) for c in columns]),
    ).otherwise(F.raise_error(F.lit("sibling lists of unequal length cannot be exploded together")))
    zipped = df.select(*others, guarded.alias("__zip"))
    gen = F.explode_outer("__zip") if outer else F.explode("__zip")
    exploded = zipped.select(*others, gen.alias("__elem"))
    picked = [F.col("__elem").getField(c).alias(c) for c in columns]
    return exploded.select(*others, *picked).select(*[_q(n) for n in df.columns])


def is_flat(df: DataFrame, keep: Sequence[str] = ()) -> bool:
    return not any(
        isinstance(f.dataType, (StructType, ArrayType)) for f in df.schema.fields if f.name not in keep
    )


def recursive_flatten(
    df: DataFrame,
    prefix: str = "",
    outer: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten structs and explode lists until no nested column is left.

    Columns in ``keep`` (provenance columns such as a page id) pass through.
    ``Laps[].Timings[].time`` ends up as ``Laps_Timings_time``.
    """
    while not is_flat(df, keep):
        lists = [
            f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType) and f.name not in keep
        ]
        df = struct_flatten(df, prefix=prefix, keep=keep)
        df = list_explode(df, lists, outer=outer, keep=keep)
    return df


def follow_path(df: DataFrame, path: Sequence[str], keep: Sequence[str] = ()) -> DataFrame | None:
    """Explode along a path of record lists (inner: empty lists give no rows).

    After each list its element struct is flattened one level, so the next
    list of the path is looked up by its joined name (``Laps`` then
    ``Laps_Timings``). Returns None when the path is absent from the schema.
    """
    current = None
    for step in path:
        current = step if current is None else f"{current}_{step}"
        field = next((f for f in df.schema.fields if f.name == current), None)
        if field is None or not isinstance(field.dataType, ArrayType):
            return None
        df = list_explode(df, [current], outer=False, keep=keep)
        elem = df.schema[current].dataType
        if isinstance(elem, StructType):
            others = [F.col(_q(c)) for c in df.columns if c != current]
            subs = [
                F.col(_q(current)).getField(s.name).alias(f"{current}_{s.name}") for s in elem.fields
            ]
            df = df.select(*others, *subs)
    return df

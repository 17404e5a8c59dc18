"""Schema conformance and relaxed unions.

- ``conform_text_table``: text columns are converted to their declared types,
  one value at a time (a bad value becomes NULL; the column still converts), and
  declared columns absent from a frame become typed NULLs, in declared order;
  undeclared columns follow as text.
- ``union_relaxed`` / ``union_by_name``: unions by column name that fill
  missing columns with NULL; the relaxed form widens conflicting types to text,
  the strict form raises on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.functions.casting import lenient_cast


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rejected_cell_count(df: DataFrame, schema: StructType) -> Column:
    """Per row: declared non-text cells whose non-empty text did not convert."""
    terms = []
    present = set(df.columns)
    for f in schema.fields:
        if isinstance(f.dataType, StringType) or f.name not in present:
            continue
        text = F.col(_q(f.name))
        typed = lenient_cast(text, f.dataType)
        terms.append(F.when(text.isNotNull() & (text != "") & typed.isNull(), 1).otherwise(0))
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("bigint")


def conform_text_table(
    df: DataFrame,
    schema: StructType,
    carry: Sequence[str] = (),
    keep_undeclared: bool = True,
) -> DataFrame:
    """Declared columns in order and type, then undeclared columns as text, then ``carry``."""
    declared = [f.name for f in schema.fields]
    extras = [c for c in df.columns if c not in declared and c not in carry] if keep_undeclared else []
    cols = [
        lenient_cast(F.col(_q(f.name)), f.dataType).alias(f.name)
        if f.name in df.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(_q(c)).cast("string").alias(c) for c in extras]
    cols += [F.col(_q(c)) for c in carry if c in df.columns]
    return df.select(*cols)


def _common_types(frames: Sequence[DataFrame], relaxed: bool) -> dict[str, object]:
    types: dict[str, object] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                types[f.name] = f.dataType
            elif types[f.name] != f.dataType:
                if not relaxed:
                    raise TypeError(
                        f"column {f.name!r} is {types[f.name].simpleString()} in one input "
                        f"and {f.dataType.simpleString()} in another"
                    )
                types[f.name] = StringType()
    return types


def union_relaxed(*frames: DataFrame) -> DataFrame:
    """Union by name; missing columns become NULL, conflicting types widen to text."""
    types = _common_types(frames, relaxed=True)
    out = None
    for df in frames:
        cast = df.select(
            *[F.col(_q(f.name)).cast(types[f.name]).alias(f.name) for f in df.schema.fields]
        )
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union by name; missing columns become NULL, conflicting types raise ``TypeError``."""
    _common_types(frames, relaxed=False)
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out

"""Conforming delivered columns to a declared schema by name.

Monthly files drift: columns move, change case (``Airport_fee``) or type
(integer ``passenger_count``).  Matching by position or merging Parquet
schemas fails on such files, so each input is selected by name, ignoring
case, and cast to the declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A declared column is missing from a delivered input."""


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    found: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in found:
            raise SchemaMismatch(f"columns {found[key]!r} and {name!r} differ only in case")
        found[key] = name
    return found


def conform(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (any case) and cast them.

    Columns named in ``keep`` come first and are passed through unchanged;
    other extra columns are dropped.  A missing declared column is an error.
    """
    wanted = [n for n in keep or []] + [f.name for f in schema.fields]
    if df.columns == wanted and all(
            df.schema[f.name].dataType == f.dataType for f in schema.fields):
        return df  # already conformed: skip a projection
    found = _by_lower_name(df)
    cols = []
    for name in keep or []:
        if name.lower() not in found:
            raise SchemaMismatch(f"missing column {name!r}; found {df.columns}")
        cols.append(F.col(f"`{found[name.lower()]}`").alias(name))
    for field in schema.fields:
        src = found.get(field.name.lower())
        if src is None:
            raise SchemaMismatch(f"missing column {field.name!r}; found {df.columns}")
        col = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def schema_drift(df: DataFrame, declared: T.StructType, source: str) -> list[tuple]:
    """Compare an input's columns with a declared schema.

    Returns one tuple per declared column and one per input column that
    matches no declared name (ignoring case): ``(source, declared_name,
    declared_type, found_name, found_type, found_position, exact_name,
    same_type)``.  This inspects metadata only; no rows are read.
    """
    positions = {f.name.lower(): (i + 1, f) for i, f in enumerate(df.schema.fields)}
    declared_lower = {f.name.lower() for f in declared.fields}
    rows = []
    for field in declared.fields:
        hit = positions.get(field.name.lower())
        dtype = field.dataType.simpleString()
        if hit is None:
            rows.append((source, field.name, dtype, None, None, None, None, None))
            continue
        pos, src = hit
        stype = src.dataType.simpleString()
        rows.append((source, field.name, dtype, src.name, stype, pos,
                     src.name == field.name, stype == dtype))
    for i, src in enumerate(df.schema.fields):
        if src.name.lower() not in declared_lower:
            rows.append((source, None, None, src.name, src.dataType.simpleString(), i + 1,
                         None, None))
    return rows

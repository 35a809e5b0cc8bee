"""Schemas fixed by the destination: conform, validate, normalize, evolve.

A destination table owns its schema.  Input is cast to it and checked before
every write, so a feed that changes shape fails loudly instead of writing
misaligned columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A write's columns differ from its destination in count, order, names or types."""


def conform_schema(
    df: DataFrame,
    target: T.StructType,
    strict: bool = True,
    fill_missing: bool = False,
) -> DataFrame:
    """Select ``target``'s columns from ``df`` in order, cast to its types.

    Source columns absent from the target are dropped.  Decimal casts round
    half away from zero.  With ``strict`` a value that does not fit raises;
    otherwise it becomes NULL.  A target column missing from ``df`` raises,
    or becomes a typed NULL with ``fill_missing``.
    """
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name not in present:
            if not fill_missing:
                raise SchemaMismatch(f"column {field.name!r} is missing from the input")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            cols.append(src.alias(field.name))
        elif strict:
            cols.append(src.cast(field.dataType).alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def validate_schema(actual: T.StructType, target: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless the column lists are identical."""
    a = [(f.name, f.dataType) for f in actual.fields]
    t = [(f.name, f.dataType) for f in target.fields]
    if len(a) != len(t):
        raise SchemaMismatch(f"column count {len(a)} differs from the target's {len(t)}")
    for i, ((an, at), (tn, tt)) in enumerate(zip(a, t)):
        if an != tn:
            raise SchemaMismatch(f"column {i} is {an!r}, the target has {tn!r}")
        if at != tt:
            raise SchemaMismatch(
                f"column {an!r} has type {at.simpleString()}, the target has {tt.simpleString()}"
            )


def normalize_name(name: str) -> str:
    """Lower case, with dots turned into underscores."""
    return name.lower().replace(".", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names and turn date columns into midnight timestamps."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DateType):
            c = c.cast(T.TimestampNTZType())
        cols.append(c.alias(normalize_name(field.name)))
    return df.select(*cols)


@dataclass(frozen=True)
class ColumnChange:
    column_name: str
    change: str  # 'added', 'dropped' or 'retyped'
    source_type: str | None
    target_type: str | None


def schema_changes(source: T.StructType, target: T.StructType) -> tuple[list[ColumnChange], str]:
    """Columns added, dropped or retyped between a source and its copy.

    Names compare lower-cased.  The action is ``'widen'`` when every change is
    an addition (the target can gain columns in place) and ``'rebuild'``
    otherwise; it is ``'none'`` when the schemas match.
    """
    src = {f.name.lower(): f.dataType.simpleString() for f in source.fields}
    tgt = {f.name.lower(): f.dataType.simpleString() for f in target.fields}
    changes = []
    for name, typ in src.items():
        if name not in tgt:
            changes.append(ColumnChange(name, "added", typ, None))
        elif tgt[name] != typ:
            changes.append(ColumnChange(name, "retyped", typ, tgt[name]))
    for name, typ in tgt.items():
        if name not in src:
            changes.append(ColumnChange(name, "dropped", None, typ))
    if not changes:
        return [], "none"
    action = "widen" if all(c.change == "added" for c in changes) else "rebuild"
    return changes, action

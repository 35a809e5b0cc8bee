"""CRM records typed by their field metadata.

CRM pages land as JSON records (one object per record, values as delivered)
next to a field list describing each field's type, length, precision and
scale.  :func:`load_described_records` builds the typed dimension: text is
cleaned for flat files, addresses are flattened to one string, booleans stay
booleans and numbers become decimals of the declared precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators.dimensions import sanitize_text

ADDRESS_PARTS = ("street", "city", "state", "postalCode", "country")


def field_type(kind: str, precision: int | None, scale: int | None) -> T.DataType:
    """Spark type of a CRM field type; unknown types stay text."""
    kind = (kind or "").lower()
    if kind in ("boolean",):
        return T.BooleanType()
    if kind in ("int", "integer"):
        return T.IntegerType()
    if kind in ("double", "percent", "currency"):
        return T.DecimalType(min(int(precision or 18), 38), int(scale or 0))
    if kind == "date":
        return T.DateType()
    if kind == "datetime":
        return T.TimestampNTZType()
    return T.StringType()


def load_described_records(records: DataFrame, fields: DataFrame, json_col: str = "record") -> DataFrame:
    """Typed, cleaned rows from JSON records and their field metadata.

    The field list is metadata (one row per field), so it is read on the
    driver to build one ``select``; the records are parsed on the executors.
    Values that do not fit their declared type become NULL.
    """
    meta = fields.select("name", "type", "precision", "scale").collect()
    parsed_schema = T.StructType(
        [
            T.StructField(
                m["name"],
                T.StructType([T.StructField(p, T.StringType()) for p in ADDRESS_PARTS])
                if (m["type"] or "").lower() == "address"
                else T.StringType(),
            )
            for m in meta
        ]
    )
    parsed = records.select(F.from_json(json_col, parsed_schema).alias("r")).select("r.*")
    cols = []
    for m in meta:
        name, kind = m["name"], (m["type"] or "").lower()
        c = F.col(f"`{name}`")
        if kind == "address":
            c = sanitize_text(F.concat_ws(", ", *[c[p] for p in ADDRESS_PARTS]))
        elif kind == "boolean":
            c = F.lower(c).isin("true", "1")
            c = F.when(F.col(f"`{name}`").isNotNull(), c)
        else:
            target = field_type(kind, m["precision"], m["scale"])
            c = sanitize_text(c) if isinstance(target, T.StringType) else c.try_cast(target)
        cols.append(c.alias(name.lower().replace(".", "_")))
    return parsed.select(*cols)

"""Declared field types, result shapes and value conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quarry.session import session_time_zone

# Declared type name -> base type of a result shape.
BASE_TYPES = {
    "boolean": "BOOLEAN",
    "pdouble": "NUMBER",
    "pfloat": "NUMBER",
    "plong": "NUMBER",
    "pdate": "DATETIME",
    "string": "STRING",
    "text_general": "STRING",
}


def base_type(type_col: Column) -> Column:
    """Base type of a declared type name; unknown names are STRING."""
    expr = None
    for name, base in BASE_TYPES.items():
        expr = F.when(type_col == name, base) if expr is None else expr.when(type_col == name, base)
    return expr.otherwise("STRING")


def discover_shape(field_decls: DataFrame) -> DataFrame:
    """One row per (core, name): the declaration with the lowest position wins."""
    winner = F.min_by(F.struct("type", "position", "indexed", "stored"), F.col("position"))
    return (field_decls.groupBy("core", "name").agg(winner.alias("w"))
            .select("core", "name", F.col("w.type").alias("type"), base_type(F.col("w.type")).alias("base_type"),
                    F.col("w.position").cast("int").alias("position"),
                    F.col("w.indexed").alias("indexed"), F.col("w.stored").alias("stored")))


def convert(col: Column, dtype: DataType, declared: str, compat: bool = False) -> Column:
    """Convert a stored value to its declared type; failures become null."""
    if declared == "boolean":
        return col.try_cast("boolean")
    if declared in ("pdouble", "pfloat"):
        return col.try_cast("double")
    if declared == "plong":
        return col.try_cast("double") if compat else col.try_cast("bigint")
    if declared == "pdate":
        return col.try_cast("timestamp")
    if declared in ("string", "text_general"):
        if isinstance(dtype, (ArrayType, MapType, StructType)):
            return F.to_json(col)
        return col.try_cast("string")
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(col)
    return col


def conform_types(docs: DataFrame, declarations: Sequence[tuple[str, str]], compat: bool = False) -> DataFrame:
    """Project ``docs`` onto declared ``(name, type)`` pairs present in it, converting each value.

    ``declarations`` is the small, fixed list of a core's declared fields (read
    from the declarations table, not from the documents).
    """
    schema = {f.name: f.dataType for f in docs.schema.fields}
    cols = [convert(F.col(name), schema[name], typ, compat).alias(name)
            for name, typ in declarations if name in schema]
    return docs.select(*cols)


def utc_text(ts: Column, spark) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC, whatever the session zone."""
    return F.to_utc_timestamp(ts, session_time_zone(spark)).cast("timestamp_ntz").cast("string")


def project_shape(docs: DataFrame, shape: StructType) -> DataFrame:
    """Keep the shape's fields, convert each value, fill absent fields with null.

    Booleans become 'true'/'false', timestamps UTC text; a value that cannot
    be converted becomes null instead of failing the job.
    """
    have = {f.name: f.dataType for f in docs.schema.fields}
    spark = docs.sparkSession
    cols = []
    for f in shape.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        src_type = have[f.name].typeName()
        if f.dataType.typeName() == "string" and src_type in ("timestamp", "timestamp_ntz"):
            val = utc_text(src, spark) if src_type == "timestamp" else src.cast("string")
        elif f.dataType.typeName() == "string" and src_type == "boolean":
            val = F.when(src, F.lit("true")).when(~src, F.lit("false"))
        else:
            val = src.try_cast(f.dataType)
        cols.append(val.alias(f.name))
    return docs.select(*cols)

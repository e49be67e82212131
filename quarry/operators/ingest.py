"""Adding documents: JSON feeds, table batches, upserts and committed snapshots.

A newer version of a document replaces the old one whole.  Versions are
ordered by ``seq``; the winner per id is found with partial aggregates
(``max`` / ``min`` of structs led by ``seq``), which combine map-side, so one
very hot id cannot overload the task that finalizes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin
from quarry.sources import snapshots
from quarry.sources.tables import COLLECTION_COLUMNS, COLLECTION_SCHEMA

# Expected JSON type of each collection field in a feed document.
FIELD_JSON_TYPES = {
    "id": "string",
    "title": "string",
    "subject": "string",
    "category": "string",
    "price": "number",
    "weight": "number",
    "views": "integer",
    "in_stock": "boolean",
    "published": "datetime",
    "tags": "strings",
    "updated_at": "datetime",
}
DOC_FIELDS = [c for c in COLLECTION_COLUMNS if c != "core"]


def json_type_name(variant_schema: Column) -> Column:
    """JSON type (string, number, boolean, array, object, null) from ``schema_of_variant`` text."""
    return (F.when(variant_schema == "STRING", "string")
            .when(variant_schema == "BOOLEAN", "boolean")
            .when(variant_schema == "VOID", "null")
            .when(variant_schema.startswith("ARRAY"), "array")
            .when(variant_schema.startswith("OBJECT"), "object")
            .when(variant_schema.isNotNull(), "number"))


def _field_schema(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")


def _typed(name: str, kind: str) -> tuple[Column, Column]:
    """(value, type_ok) of one field: value is null unless the JSON type fits."""
    st = _field_schema(name)
    if kind == "string":
        ok = st == "STRING"
        val = F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
    elif kind == "number":
        ok = st.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")
        val = F.expr(f"try_variant_get(_v, '$.{name}', 'double')")
    elif kind == "integer":
        ok = st.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$")
        val = F.expr(f"try_variant_get(_v, '$.{name}', 'bigint')")
        ok = ok & val.isNotNull()
    elif kind == "boolean":
        ok = st == "BOOLEAN"
        val = F.expr(f"try_variant_get(_v, '$.{name}', 'boolean')")
    elif kind == "datetime":
        val = F.expr(f"try_cast(try_variant_get(_v, '$.{name}', 'string') as timestamp)")
        ok = (st == "STRING") & val.isNotNull() & F.expr(f"try_variant_get(_v, '$.{name}', 'string')").rlike(DATE_TIME)
    elif kind == "strings":
        ok = st.isin("ARRAY<STRING>", "ARRAY<VOID>")
        val = F.expr(f"try_variant_get(_v, '$.{name}', 'array<string>')")
    else:
        raise ValueError(kind)
    return val, ok


#: A full ISO-8601 date and time. Spark's cast alone would also take "12:30" or "2024".
DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def parsed_json(feed: DataFrame, name: str = "_v") -> DataFrame:
    """Add the JSON value of column ``doc``; null where it is malformed.

    An object that repeats a key keeps the last value, at every depth.  That is
    a setting of the session, which this turns on.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return feed.withColumn(name, F.expr("try_parse_json(doc)"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each feed row's JSON document with the collection schema.

    Adds the typed collection columns plus flags: ``is_object``, ``has_id``,
    ``wrong_type`` (a non-null value of the wrong JSON type, nulled),
    ``unknown_keys`` and ``accepted`` (an object with a non-empty string id).
    """
    v = parsed_json(feed)
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    cols, wrong = [], F.lit(False)
    for name in DOC_FIELDS:
        val, ok = _typed(name, FIELD_JSON_TYPES[name])
        present = _field_schema(name).isNotNull() & (_field_schema(name) != "VOID")
        cols.append(F.when(ok, val).cast(COLLECTION_SCHEMA[name].dataType).alias(name))
        if name != "id":
            wrong = wrong | (present & ~ok)
    known = F.array(*[F.lit(c) for c in COLLECTION_COLUMNS])
    unknown = F.size(F.array_except(F.coalesce(F.expr("json_object_keys(doc)"), F.array().cast("array<string>")), known)) > 0
    out = v.select("seq", "core", "received_at", "doc", is_object.alias("is_object"), *cols,
                   F.coalesce(wrong, F.lit(False)).alias("wrong_type"),
                   F.coalesce(unknown, F.lit(False)).alias("unknown_keys"))
    has_id = F.col("is_object") & F.coalesce(F.col("id") != "", F.lit(False))
    return (out.withColumn("has_id", has_id)
            .withColumn("wrong_type", F.col("is_object") & F.col("wrong_type"))
            .withColumn("unknown_keys", F.col("is_object") & F.col("unknown_keys"))
            .withColumn("accepted", F.col("has_id")))


def feed_rejections(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``seq, core, received_at, doc, reason``."""
    reason = F.when(~F.col("is_object"), "malformed").otherwise("missing_id")
    return parsed.where(~F.col("accepted")).select("seq", "core", "received_at", "doc", reason.alias("reason"))


def wrong_type_report(parsed: DataFrame) -> DataFrame:
    """Accepted rows that had values nulled for a wrong JSON type."""
    return parsed.where(F.col("accepted") & F.col("wrong_type")).select("seq", "core", "id", "doc")


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Latest accepted version per id with the number of distinct accepted seq."""
    acc = parsed.where("accepted")
    win = F.max_by(F.struct("seq", "core", "received_at"), F.col("seq"))
    return (acc.groupBy("id").agg(win.alias("w"), F.count_distinct("seq").alias("versions"))
            .select("id", F.col("w.core").alias("core"), F.col("w.seq").alias("seq"),
                    F.col("w.received_at").alias("received_at"), "versions"))


def feed_winners(parsed: DataFrame) -> DataFrame:
    """The highest-seq accepted row of each id, as collection rows plus ``seq``."""
    body = F.struct(*[F.col(c) for c in COLLECTION_COLUMNS])
    return (parsed.where("accepted").groupBy("id")
            .agg(F.max_by(body, F.col("seq")).alias("d"), F.max("seq").alias("seq"))
            .select(*[F.col(f"d.{c}").alias(c) for c in COLLECTION_COLUMNS], "seq"))


def replace_documents(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """Documents whose id has a winner are replaced whole; new ids are added."""
    kept = docs.select(*COLLECTION_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.select(*COLLECTION_COLUMNS).unionByName(winners.select(*COLLECTION_COLUMNS))


def ingest_json(docs: DataFrame, feed: DataFrame) -> DataFrame:
    """The collection after adding every accepted feed document."""
    return replace_documents(docs, feed_winners(parse_feed(feed)))


def batch_winners(batches: DataFrame, each: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Winning row per id over all batches, or in each group of equal columns ``each``, and the quarantined rows.

    Null ids are rejected.  Exact repeats count once.  The highest ``seq``
    wins; when two different rows share an id and its highest seq, both are
    rejected and the id keeps its previous document.
    """
    spark = batches.sparkSession
    cols = [c for c in batches.columns if c not in ("id", "seq", *each)]
    valid = batches.where(F.col("id").isNotNull())
    row = F.struct(*[F.col(c) for c in cols])
    agg = (valid.groupBy(*each, "id")
           .agg(F.max(F.struct(F.col("seq"), row.alias("r"))).alias("hi"),
                F.min(F.struct((-F.col("seq")).alias("seq"), row.alias("r"))).alias("lo")))
    unique = F.col("hi.r").eqNullSafe(F.col("lo.r"))
    winners = (agg.where(unique)
               .select(*each, "id", F.col("hi.seq").alias("seq"), *[F.col(f"hi.r.{c}").alias(c) for c in cols]))
    conflicted = agg.where(~unique).select(*each, "id", F.col("hi.seq").alias("seq"))
    null_ids = batches.where(F.col("id").isNull()).select(*batches.columns, F.lit("null_id").alias("reason"))
    conflict_rows = (valid.join(conflicted, [*each, "id", "seq"], "left_semi").dropDuplicates()
                     .select(*batches.columns, F.lit("conflict").alias("reason")))
    return winners, null_ids.unionByName(conflict_rows)


def ingest_table(docs: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all table batches at once: (new collection, quarantined rows)."""
    winners, rejected = batch_winners(batches)
    return replace_documents(docs, winners), rejected


def upsert(docs: DataFrame, batches: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Apply one batch: each id in it replaces or adds its document."""
    return ingest_table(docs, batches.where(F.col("batch_id") == F.lit(batch_id)))


def snapshot_diff(docs: DataFrame, batches: DataFrame) -> DataFrame:
    """Per accepted batch id: added, unchanged or replaced, with the changed columns."""
    winners, _ = batch_winners(batches)
    old = docs.select(*[F.col(c).alias(f"_old_{c}") for c in COLLECTION_COLUMNS])
    joined = winners.join(old, F.col("id") == F.col("_old_id"), "left")
    names = sorted(c for c in COLLECTION_COLUMNS)
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in names]))
    status = (F.when(F.col("_old_id").isNull(), "added")
              .when(F.size(diffs) == 0, "unchanged").otherwise("replaced"))
    return joined.select("id", status.alias("status"),
                         F.when(F.col("_old_id").isNull(), F.array().cast("array<string>"))
                         .otherwise(diffs).alias("changed"))


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new committed version under ``root``; return its folder."""
    version = snapshots.new_version_dir(root, "snapshot")
    df.write.parquet(version)
    snapshots.commit(df.sparkSession, root, version)
    return version


def read_snapshot(spark, root: str) -> DataFrame:
    version = snapshots.current(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(version)


def later_minimum(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """For each row, the minimum ``value_col`` over rows with a strictly greater ``order_col``.

    Rows are sorted into ranges of about equal numbers of rows; each range is
    scanned in its own task, and a small table with the minimum of every range
    supplies the contribution of all later ranges.
    """
    ranges = pin(df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()))
    after = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    later = ranges.groupBy("_range").agg(F.min(value_col).alias("_least")).select("_range", F.min("_least").over(after).alias("_later"))
    within = Window.partitionBy("_range").orderBy((-F.col(order_col)).asc()).rangeBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_within", F.min(value_col).over(within)).join(F.broadcast(later), "_range", "left")
            .withColumn(out_col, F.least("_within", "_later"))
            .drop("_range", "_within", "_later"))


def later_minimum_of_key(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """As :func:`later_minimum`, but over the rows with the same ``key``; ``order_col`` is unique.

    Rows are sorted by key and order into ranges, so a key with very many rows
    spreads over several.  Such a key is the first or last of each range it
    reaches, so a table of at most two rows per range carries its minima over.
    """
    ranges = pin(df.repartitionByRange(key, order_col).withColumn("_range", F.spark_partition_id()))
    # One row per range.
    ends = F.broadcast(ranges.groupBy("_range").agg(F.min(key).alias("_first"), F.max(key).alias("_last")))
    edges = (ranges.join(ends, "_range").where((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
             .groupBy(key, "_range").agg(F.min(value_col).alias("_least")))
    after = Window.partitionBy(key).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = edges.select(key, "_range", F.min("_least").over(after).alias("_later"))
    within = Window.partitionBy("_range", key).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_within", F.min(value_col).over(within)).join(F.broadcast(later), [key, "_range"], "left")
            .withColumn(out_col, F.least("_within", "_later"))
            .drop("_range", "_within", "_later"))


def document_history(feed: DataFrame) -> DataFrame:
    """Which version of each document was visible when, and what it changed.

    A version arrives at its ``received_at``; of those that have arrived, the
    one with the highest ``seq`` is visible.  One row per version that ever
    was: ``id, seq, core, visible_from, visible_to, changed``.  ``visible_to``
    is null for the latest version.  ``changed`` names the columns that differ
    from the version before, and is null for the first one.
    """
    versions = pin(parse_feed(feed).where("accepted").dropDuplicates(["seq"]).select("seq", "received_at", *COLLECTION_COLUMNS))
    timed = later_minimum_of_key(versions.select("id", "seq", "received_at"), "id", "seq", "received_at", "visible_to")
    shown = timed.where(F.col("visible_to").isNull() | (F.col("visible_to") > F.col("received_at")))
    rows = pin(versions.join(shown.select("seq", "visible_to"), "seq"))
    # The version before ends at the moment when this one arrives.
    before = rows.where(F.col("visible_to").isNotNull()).select(
        F.col("id").alias("_id"), F.col("visible_to").alias("_until"), F.struct(*COLLECTION_COLUMNS).alias("_old"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(COLLECTION_COLUMNS)]))
    return (rows.join(before, (F.col("id") == F.col("_id")) & (F.col("received_at") == F.col("_until")), "left")
            .select("id", "seq", "core", F.col("received_at").alias("visible_from"), "visible_to",
                    F.when(F.col("_id").isNotNull(), changed).alias("changed")))


def feed_validation_report(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per core: rows, distinct seq, and distinct seq that are malformed, lack an id,
    carry wrong types or unknown keys, or arrived late.  Rows equal in ``seq`` are copies."""
    flags = ("is_object", "has_id", "wrong_type", "unknown_keys")
    single = (parse_feed(feed).groupBy("seq")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("core").alias("core"), F.max("received_at").alias("received_at"),
                   *[F.max(c).alias(c) for c in flags]))
    timed = later_minimum(single, "seq", "received_at", "_later_min")
    late = F.col("_later_min") < F.col("received_at") - F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    return (timed.groupBy("core").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.count_if(~F.col("is_object")).alias("malformed"),
        F.count_if(F.col("is_object") & ~F.col("has_id")).alias("missing_id"),
        F.count_if("wrong_type").alias("wrong_type"),
        F.count_if("unknown_keys").alias("unknown_keys"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late")))


def feed_schema_drift(feed: DataFrame, declared_names: DataFrame) -> DataFrame:
    """Top-level keys the feed sends per core, their JSON types, and whether declared.

    ``declared_names``: ``core, name`` from the (small, fixed) declarations table.
    """
    objs = (parsed_json(feed.select("seq", "core", "doc"))
            .where(F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))))
    kv = objs.select("seq", "core", F.explode(F.from_json(F.to_json("_v"), "map<string,variant>")).alias("key", "value"))
    typed = kv.select("seq", "core", "key", json_type_name(F.expr("schema_of_variant(value)")).alias("t"))
    agg = (typed.groupBy("core", "key")
           .agg(F.count_distinct("seq").alias("rows"), F.array_sort(F.collect_set("t")).alias("types")))
    decl = declared_names.select("core", F.col("name").alias("key"), F.lit(True).alias("_d")).distinct()
    return (agg.join(decl, ["core", "key"], "left")
            .select("core", "key", F.col("rows").cast("bigint").alias("rows"), "types",
                    F.coalesce("_d", F.lit(False)).alias("declared")))

"""Reports and loads over the staged feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import coerce as C
from ledgerflow.functions import envelope as E
from ledgerflow.functions.periods import to_minute
from ledgerflow.operators import loads as LD
from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.operators.merge import BATCH_BROADCAST_ROWS, assign_ids, max_id
from ledgerflow.operators.ordering import with_global_position
from ledgerflow.operators.versions import newest_per_key
from ledgerflow.schemas import DELIVERY_FIELDS, DELIVERY_TEXT_FIELDS, DELIVERY_VALUE_COLUMNS, DIMENSION_TEXT_FIELDS
from ledgerflow.sources.tables import read_table

FEEDS = {"couriers": "stg_couriers", "restaurants": "stg_restaurants", "deliveries": "stg_deliveries"}


def _stg(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_table(spark, tables_dir, FEEDS[feed])


def flatten_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flatten_couriers(_stg(spark, tables_dir, "couriers"))


def flatten_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flatten_restaurants(_stg(spark, tables_dir, "restaurants"))


def flatten_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flatten_deliveries(_stg(spark, tables_dir, "deliveries"))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = Q.typed_deliveries(S.flatten_deliveries(_stg(spark, tables_dir, "deliveries")))
    return typed.select("staging_id", "array_pos", "order_id", "order_ts", "delivery_ts",
                        "rate", "sum", "tip_sum", "bad_fields")


def envelope_parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        S.parse_status(_stg(spark, tables_dir, feed)).select(F.lit(feed).alias("source"), "*")
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_fields(fields: tuple[str, ...]) -> Column:
    return F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]), lambda x: x.isNotNull())


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    couriers = S.flatten_couriers(_stg(spark, tables_dir, "couriers")).select(
        F.lit("couriers").alias("source"), "staging_id", "array_pos",
        F.explode(_null_fields(("_id", "name"))).alias("field"))
    deliveries = S.flatten_deliveries(_stg(spark, tables_dir, "deliveries")).select(
        F.lit("deliveries").alias("source"), "staging_id", "array_pos",
        F.explode(_null_fields(DELIVERY_FIELDS)).alias("field"))
    return couriers.unionByName(deliveries)


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = S.flatten_deliveries(_stg(spark, tables_dir, "deliveries"))
    negative = recs.filter(F.coalesce(C.to_money(F.col("sum")) < F.lit(0), F.lit(False))).select(
        F.lit("deliveries").alias("source"),
        F.concat_ws(":", F.col("staging_id").cast("string"), F.col("array_pos").cast("string")).alias("row_ref"),
        F.lit("sum_negative").alias("rule"))
    ledger = read_table(spark, tables_dir, "dm_courier_ledger")
    months = ledger.filter(~F.col("settlement_month").between(1, 12)).select(
        F.lit("ledger").alias("source"), F.col("id").cast("string").alias("row_ref"),
        F.lit("month_range").alias("rule"))
    return negative.unionByName(months)


def _width_violations(recs: DataFrame, source: str, text_fields: tuple[str, ...],
                      money_fields: tuple[str, ...] = ()) -> DataFrame:
    items = [
        F.when(C.too_wide(F.col(f)), F.struct(F.lit(f).alias("field"), C.text_width(F.col(f)).alias("length")))
        for f in text_fields
    ] + [
        F.when(C.money_overflows(F.col(f)), F.struct(F.lit(f).alias("field"), F.lit(None).cast("int").alias("length")))
        for f in money_fields
    ]
    hits = F.filter(F.array(*items), lambda x: x.isNotNull())
    return recs.select(F.lit(source).alias("source"), "staging_id", "array_pos",
                       F.explode(hits).alias("v")).select(
        "source", "staging_id", "array_pos", "v.field", F.col("v.length").cast("int").alias("length"))


def check_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _width_violations(S.flatten_couriers(_stg(spark, tables_dir, "couriers")), "couriers", DIMENSION_TEXT_FIELDS)
    r = _width_violations(S.flatten_restaurants(_stg(spark, tables_dir, "restaurants")), "restaurants",
                          DIMENSION_TEXT_FIELDS)
    d = _width_violations(S.flatten_deliveries(_stg(spark, tables_dir, "deliveries")), "deliveries",
                          DELIVERY_TEXT_FIELDS, ("sum", "tip_sum"))
    return c.unionByName(r).unionByName(d)


def _by_value(text: Column) -> Column:
    """Numeric texts compared by value: 4.50 and 4.5 normalise alike."""
    num = F.trim(text).try_cast("decimal(38,18)")
    return F.when(C.is_number(text) & num.isNotNull(), num.cast("string")).otherwise(text)


def _version_text(fields: Column) -> Column:
    """A record's field tuple as JSON text, NULLs kept, so tuples compare with NULL equal to NULL."""
    return F.to_json(fields, {"ignoreNullFields": "false"})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = S.flatten_couriers(_stg(spark, tables_dir, "couriers")).select(
        F.lit("couriers").alias("source"), F.col("_id").alias("key_value"), "staging_id",
        _version_text(F.struct("_id", "name")).alias("version"))
    numeric = ("rate", "sum", "tip_sum")
    d = S.flatten_deliveries(_stg(spark, tables_dir, "deliveries")).select(
        F.lit("deliveries").alias("source"), F.col("order_id").alias("key_value"), "staging_id",
        _version_text(F.struct(*[(_by_value(F.col(f)) if f in numeric else F.col(f)).alias(f)
                                 for f in DELIVERY_FIELDS])).alias("version"))
    recs = c.unionByName(d).filter(F.col("key_value").isNotNull())
    g = recs.groupBy("source", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("staging_id").alias("snapshots"),
        F.countDistinct("version").alias("versions"),
    )
    return g.filter(F.col("occurrences") >= 2)


def _known_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.known_courier_ids(read_table(spark, tables_dir, "dds_couriers"), _stg(spark, tables_dir, "couriers"))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = S.flatten_deliveries(_stg(spark, tables_dir, "deliveries")).filter(F.col("courier_id").isNotNull())
    known = _known_couriers(spark, tables_dir)
    orphans = recs.join(maybe_broadcast(known, fits_broadcast(known)), "courier_id", "left_anti")
    return orphans.select("staging_id", "array_pos", "order_id", "courier_id")


def _checked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = _stg(spark, tables_dir, "deliveries")
    return staged, Q.checked_deliveries(staged, _known_couriers(spark, tables_dir))


def quarantine_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged, checked = _checked(spark, tables_dir)
    return Q.delivery_quarantine(staged, checked)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged, checked = _checked(spark, tables_dir)
    q = Q.delivery_quarantine(staged, checked)
    per_reason = q.groupBy("reason").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("staging_id").alias("snapshots"),
    )
    total = q.agg(
        F.countDistinct(F.col("staging_id"), F.coalesce(F.col("array_pos"), F.lit(-1))).alias("items"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("staging_id").alias("snapshots"),
    ).select(F.lit("total").alias("reason"), "items", "distinct_orders", "snapshots")
    return per_reason.unionByName(total)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = S.flatten_deliveries(_stg(spark, tables_dir, "deliveries"))
    w = newest_per_key(recs, "order_id")
    return w.select("order_id", "staging_id", "update_ts", "array_pos",
                    *[f for f in DELIVERY_FIELDS if f != "order_id"])


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "dds_deliveries")
    staged, checked = _checked(spark, tables_dir)
    batch = LD.delivery_winners(checked).select("order_id")
    existing = LD.stored_rows_for(stored.select("order_id"), batch, "order_id")
    new_keys = batch.join(maybe_broadcast(existing, fits_broadcast(existing, BATCH_BROADCAST_ROWS)),
                          "order_id", "left_anti")
    return assign_ids(new_keys, "order_id", max_id(stored))


def new_couriers_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = Q.valid_dimension_records(S.flatten_couriers(_stg(spark, tables_dir, "couriers")))
    stored = read_table(spark, tables_dir, "dds_couriers").select("_id")
    fresh = recs.join(maybe_broadcast(stored, fits_broadcast(stored)), "_id", "left_anti")
    newest = newest_per_key(fresh, "_id").select("_id", "name")
    stats = fresh.groupBy("_id").agg(F.min("update_ts").alias("first_seen"), F.count(F.lit(1)).alias("records"))
    return newest.join(stats, "_id")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = S.flatten_couriers(_stg(spark, tables_dir, "couriers"))
    ordered = with_global_position(
        recs, [F.col("_id").asc_nulls_last(), F.col("staging_id").asc(), F.col("array_pos").asc()])
    return ordered.select("pos", "staging_id", "array_pos", "_id", "name")


def snapshot_overlap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _stg(spark, tables_dir, "deliveries")
    run = to_minute(F.col("update_ts"))
    env = staged.select(run.alias("run_minute"), E.envelope_status(F.col("value")).alias("status")).groupBy(
        "run_minute").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("status").isin(E.MALFORMED, E.NOT_ARRAY)).alias("bad_envelopes"))
    recs = S.flatten_deliveries(staged).select(run.alias("run_minute"), "order_id")
    rec_counts = recs.groupBy("run_minute").agg(F.count(F.lit(1)).alias("records"))
    orders = recs.filter(F.col("order_id").isNotNull()).distinct()
    stored = LD.stored_rows_for(read_table(spark, tables_dir, "dds_deliveries").select("order_id"),
                                orders, "order_id").withColumn("_stored", F.lit(True))
    small = fits_broadcast(stored, BATCH_BROADCAST_ROWS)
    flagged = orders.join(maybe_broadcast(stored, small), "order_id", "left")
    per_run = flagged.groupBy("run_minute").agg(
        F.count(F.lit(1)).alias("distinct_orders"),
        F.count_if(F.col("_stored").isNotNull()).alias("stored_orders"))
    out = _null_safe_join(_null_safe_join(env, rec_counts), per_run)
    return out.select(
        "run_minute", "envelopes", "bad_envelopes",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("distinct_orders", F.lit(0)).cast("bigint").alias("distinct_orders"),
        F.coalesce("stored_orders", F.lit(0)).cast("bigint").alias("stored_orders"),
        (F.coalesce("distinct_orders", F.lit(0)) - F.coalesce("stored_orders", F.lit(0))).cast("bigint")
        .alias("unstored_orders"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: str = "run_minute") -> DataFrame:
    """Left join on a key that may be NULL (the run of rows with no load time)."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")

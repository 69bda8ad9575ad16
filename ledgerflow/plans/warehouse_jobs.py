"""Warehouse jobs: bootstrap, staging, retention, loads and ledger refreshes.

Job functions (``run_*``) act on a :class:`~ledgerflow.warehouse.Warehouse`
and publish whole tables.  The query functions at the bottom run a job
against a fresh warehouse under the session's checkpoint root, seeded with
the tables in ``tables_dir``, and return the table the job published.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import ntz, parse_as_of, retention_cutoff
from ledgerflow.operators import ledger as L
from ledgerflow.operators import loads as LD
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.operators.ledger_merge import ledger_rules, merge_ledger
from ledgerflow.operators.merge import max_id
from ledgerflow.operators.ordering import with_global_position
from ledgerflow.operators.pack import pack
from ledgerflow.schemas import DELIVERIES_DDL, LEDGER_KEY, TABLE_DDL, WAREHOUSE_TABLES
from ledgerflow.session import scratch_location
from ledgerflow.sources import api_pages as P
from ledgerflow.sources.tables import read_table
from ledgerflow.warehouse import PART, PublishError, Rule, Warehouse, not_null_rules

log = logging.getLogger(__name__)

QUARANTINE = "fail", "quarantine"
LOAD_DATE = "coalesce(date_format(update_ts, 'yyyyMMdd'), 'undated')"
STAGING = ("stg_couriers", "stg_restaurants", "stg_deliveries")
ENDPOINT_TABLES = {"couriers": "stg_couriers", "restaurants": "stg_restaurants", "deliveries": "stg_deliveries"}


def _check_mode(on_error: str) -> None:
    if on_error not in QUARANTINE:
        raise ValueError(f"on_error must be one of {QUARANTINE}, got {on_error!r}")


def _reject_counts(rejects: DataFrame) -> dict[str, int]:
    """Rejects per reason; one row per reason reaches the driver."""
    return {r["reason"]: int(r["count"]) for r in rejects.groupBy("reason").count().collect()}


# -- bootstrap and staging --------------------------------------------------

def run_bootstrap(wh: Warehouse) -> DataFrame:
    """Create each missing table empty; existing tables keep their schema and rows."""
    spark = wh.spark
    rows = []
    for name in WAREHOUSE_TABLES:
        existed = wh.exists(name)
        if not existed:
            wh.publish(name, spark.createDataFrame([], TABLE_DDL[name]))
        table = wh.read(name)
        rows.append((name, existed, table.count(), ",".join(c.lower() for c in table.columns)))
    return spark.createDataFrame(rows, "table_name string, existed boolean, row_count bigint, column_names string")


def run_staging_retention(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Publish each staging table without rows loaded at or before yesterday's midnight.

    Tables stored by load date keep the files of later dates; only those of
    that day are read and written anew.  Other tables are stored so from now on.
    """
    cutoff = retention_cutoff(as_of)
    last, parts = f"{PART}={cutoff:%Y%m%d}", []
    for table in STAGING:
        folders = [(folder, folder.split("/")[-1]) for folder in wh.folders(table)]
        rows, later, keys = wh.read(table), [], [["id"]]
        if folders and all(name.startswith(f"{PART}=") for _, name in folders):
            # Rows without a load time lie under a name that sorts after all dates.
            later, keys = [folder for folder, name in folders if name > last], None
            rows = wh.read_folders(table, [folder for folder, name in folders if name == last])
        kept = rows.filter(F.col("update_ts").isNull() | (F.col("update_ts") > ntz(cutoff)))
        published = wh.publish(table, kept, unique_keys=keys, part=F.expr(LOAD_DATE), carried=later)
        parts.append(published.select(F.lit(table[4:]).alias("source"), "id", "update_ts", "value"))
    return reduce(DataFrame.unionByName, parts)


def pack_records(records: DataFrame, as_of: dt.datetime, chunk: int = 1000) -> DataFrame:
    """Envelopes (without ids) of extract records in offset order, at most ``chunk`` each."""
    envelopes = pack(records, "record_offset", ["endpoint", "extract_id"], chunk)
    return envelopes.withColumn("update_ts", ntz(as_of))


def append_envelopes(wh: Warehouse, envelopes: DataFrame, chunk: int) -> DataFrame:
    """Give envelopes staging ids above each table's maximum and append them.

    Ids increase with (extract, seq) within each staging table.  The rows are
    first written to ``pending_envelopes`` with their ids, so a run that stops
    on the way can be finished later without staging anything twice.
    """
    finish_appending(wh)
    if "path" not in envelopes.columns:
        envelopes = envelopes.withColumn("path", F.lit(None).cast("bigint"))
    staged = []
    for endpoint, table in ENDPOINT_TABLES.items():
        mine = envelopes.filter(F.col("endpoint") == F.lit(endpoint))
        start = max_id(wh.read(table))
        ranked = with_global_position(mine, [F.col("extract_id").asc(), F.col("seq").asc()], "_rank")
        staged.append(ranked.withColumn("id", (F.lit(start) + F.col("_rank") + F.lit(1)).cast("bigint")).drop("_rank"))
    out = reduce(DataFrame.unionByName, staged).withColumn("chunk", F.lit(chunk).cast("bigint"))
    pending = wh.publish("pending_envelopes", out)
    finish_appending(wh)
    return pending.select("endpoint", "extract_id", "seq", "record_count", "value", "update_ts", "id")


def finish_appending(wh: Warehouse) -> None:
    """Append those pending envelopes that are not staged yet, then record them in ``staged_envelopes``.

    Rows are also landed for streams, before they are staged: a stop in
    between lands them again, which streams tolerate, but never loses them.
    """
    if not wh.exists("pending_envelopes"):
        return
    pending = wh.read("pending_envelopes")
    if pending.isEmpty():
        return
    for endpoint, table in ENDPOINT_TABLES.items():
        mine = pending.filter(F.col("endpoint") == endpoint).join(wh.read(table).select("id"), "id", "left_anti")
        if not mine.isEmpty():
            rows = mine.select("id", "update_ts", "value")
            wh.land(table, rows)
            wh.append(table, rows, unique_keys=[["id"]], part=F.expr(LOAD_DATE))
    book = pending.select("endpoint", "extract_id", "seq", "id", "chunk", "path")
    if wh.exists("staged_envelopes"):
        wh.append("staged_envelopes", book.join(wh.read("staged_envelopes"), ["endpoint", "id"], "left_anti"))
    else:
        wh.publish("staged_envelopes", book)
    wh.publish("pending_envelopes", pending.limit(0))


def run_extract_to_staging(wh: Warehouse, pages: DataFrame, as_of: dt.datetime, chunk: int = 1000) -> DataFrame:
    """Append envelopes of complete extracts to their staging tables.

    Every failed extract is listed in the table ``failed_extracts`` with the
    offset and page that ended it, and stages nothing.
    """
    result = P.scan(pages)
    failed = wh.publish("failed_extracts", result.failed())
    log.warning("%d extracts failed; the table failed_extracts lists them", failed.count())
    return append_envelopes(wh, pack_records(result.records, as_of, chunk), chunk)


# -- detail loads -----------------------------------------------------------

def _dimension_rules() -> list[Rule]:
    return not_null_rules(["_id", "name"]) + [
        Rule("width:_id", F.char_length(F.rtrim("_id")) > 255),
        Rule("width:name", F.char_length(F.rtrim("name")) > 255),
    ]


def run_load_dimension(wh: Warehouse, table: str, staging: str, on_error: str = "quarantine",
                       rows: Column | None = None) -> DataFrame:
    """Load a staged dimension, or only those staged ``rows`` that meet a condition."""
    _check_mode(on_error)
    staged = wh.read(staging)
    batch = LD.dimension_batch(staged if rows is None else staged.where(rows))
    if on_error == "fail" and (counts := _reject_counts(batch.rejects)):
        raise PublishError(table, counts)
    wh.publish(f"quarantine_{table}", batch.rejects)
    return wh.publish(table, LD.merged_dimension(wh.read_versioned(table), batch.winners), rules=_dimension_rules(), unique_keys=[["_id"]])


def _delivery_rules() -> list[Rule]:
    cols = [c.split()[0] for c in DELIVERIES_DDL.split(", ")]
    return not_null_rules(cols) + [
        Rule("sum_negative", F.col("sum") < 0),
    ] + [Rule(f"width:{c}", F.char_length(F.rtrim(c)) > 255)
         for c in ("order_id", "delivery_id", "courier_id", "address")]


def known_couriers(wh: Warehouse) -> DataFrame:
    return wh.read("dds_couriers").select(F.col("_id").alias("courier_id"))


def run_load_deliveries(wh: Warehouse, on_error: str = "quarantine", rows: Column | None = None) -> DataFrame:
    """Load staged deliveries, or only those staged ``rows`` that meet a condition; couriers must be loaded already."""
    _check_mode(on_error)
    staged, known = wh.read("stg_deliveries"), known_couriers(wh)
    batch = LD.delivery_batch(staged if rows is None else staged.where(rows), known)
    if on_error == "fail" and (counts := _reject_counts(batch.rejects)):
        raise PublishError("dds_deliveries", counts)
    wh.publish("quarantine_deliveries", batch.rejects)
    return LD.publish_deliveries(wh, batch.winners, _delivery_rules(), _courier_check(known))


def _courier_check(known: DataFrame) -> dict[str, Callable[[DataFrame], int]]:
    """Counts deliveries whose courier is not ``known``."""
    known = maybe_broadcast(known, fits_broadcast(known))
    return {"unknown_courier": lambda deliveries: deliveries.join(known, "courier_id", "left_anti").count()}


def run_validated_publish(wh: Warehouse) -> DataFrame:
    """Load couriers and deliveries if nothing is rejected and both whole tables pass; else raise and publish nothing.

    All checks run before anything is written.  The couriers are published
    first, so a stop in between leaves no delivery without its courier.
    """
    couriers = LD.merged_dimension(wh.read_versioned("dds_couriers"), LD.dimension_batch(wh.read("stg_couriers")).winners)
    known = couriers.select(F.col("_id").alias("courier_id"))
    batch = LD.delivery_batch(wh.read("stg_deliveries"), known)
    if counts := _reject_counts(batch.rejects):
        raise PublishError("dds_deliveries", counts)
    deliveries = LD.merged_deliveries(wh.read_versioned("dds_deliveries"), batch.winners)
    wh.check("dds_couriers", couriers, _dimension_rules(), [["_id"]])
    wh.check("dds_deliveries", deliveries, _delivery_rules(), [["order_id"], ["id"]], _courier_check(known))
    wh.publish("dds_couriers", couriers)
    return LD.publish_deliveries(wh, batch.winners)


# -- ledger -----------------------------------------------------------------

def run_refresh_ledger(wh: Warehouse, mode: str) -> DataFrame:
    fresh = L.courier_ledger(wh.read("dds_deliveries"), wh.read("dds_couriers"), mode)
    merged = merge_ledger(wh.read("dm_courier_ledger"), fresh, mode)
    return wh.publish("dm_courier_ledger", merged, rules=ledger_rules(), unique_keys=[list(LEDGER_KEY), ["id"]])


def run_incremental_ledger_monthly(wh: Warehouse) -> DataFrame:
    """Recompute only courier-months touched by new or changed orders.

    Loads couriers and deliveries first (quarantine mode).  Only the
    winners of the staged batch can change an order, so the touched keys
    come from the batch and its stored counterparts; the fact table is read
    once, filtered by a broadcast of those keys when they pass the size check.
    """
    run_load_dimension(wh, "dds_couriers", "stg_couriers")
    batch = LD.delivery_batch(wh.read("stg_deliveries"), known_couriers(wh))
    found = []

    def find_touched(changes: DataFrame) -> None:
        key = lambda state: F.struct(F.col(f"{state}.courier_id").alias("courier_id"), F.year(f"{state}.order_ts").alias("settlement_year"),
                                     F.month(f"{state}.order_ts").alias("settlement_month"))
        old = F.when(F.col("before").isNotNull(), key("before"))
        keys = changes.where(~F.col("values").eqNullSafe(F.col("before"))).select(F.explode(F.array(key("values"), old)).alias("key"))
        found.append(keys.where("key is not null").select("key.*").distinct().checkpoint(eager=True))

    new_facts = LD.publish_deliveries(wh, batch.winners, _delivery_rules(), before_publish=find_touched)
    touched, = found
    small = fits_broadcast(touched, LD.BATCH_BROADCAST_ROWS)
    wh.publish("quarantine_deliveries", batch.rejects)
    facts = new_facts.withColumn("settlement_year", F.year("order_ts")).withColumn("settlement_month", F.month("order_ts"))
    facts = facts.join(maybe_broadcast(touched, small), list(LEDGER_KEY), "left_semi").drop(
        "settlement_year", "settlement_month")
    fresh = L.courier_ledger(facts, wh.read("dds_couriers"), L.MONTHLY)
    stored = wh.read("dm_courier_ledger")
    t = maybe_broadcast(touched, small)
    untouched = stored.join(t, list(LEDGER_KEY), "left_anti")
    touched_stored = stored.join(t, list(LEDGER_KEY), "left_semi")
    # New ids must clear every stored id, not only those of touched rows.
    merged_touched = merge_ledger(touched_stored, fresh, L.MONTHLY, id_floor=max_id(stored))
    merged = untouched.select(*merged_touched.columns).unionByName(merged_touched)
    return wh.publish("dm_courier_ledger", merged, rules=ledger_rules(), unique_keys=[list(LEDGER_KEY), ["id"]])


def run_warehouse_refresh(wh: Warehouse, pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One scheduled run, in order; each step reads what the previous one published."""
    run_extract_to_staging(wh, pages, as_of)
    run_staging_retention(wh, as_of)
    run_load_dimension(wh, "dds_couriers", "stg_couriers")
    run_load_dimension(wh, "dds_restaurants", "stg_restaurants")
    run_load_deliveries(wh, "quarantine")
    return run_refresh_ledger(wh, L.COMPAT)


# -- query functions over a seeded scratch warehouse --------------------------

def seeded_warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_location(spark, purpose), seed_dir=tables_dir)


def warehouse_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_bootstrap(seeded_warehouse(spark, tables_dir, "bootstrap"))


def staging_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return run_staging_retention(seeded_warehouse(spark, tables_dir, "retention"), parse_as_of(as_of))


def extract_to_staging(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                       chunk: int = 1000) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, "extract")
    return run_extract_to_staging(wh, wh.read("api_pages"), parse_as_of(as_of), chunk)


def load_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_load_dimension(seeded_warehouse(spark, tables_dir, "couriers"), "dds_couriers", "stg_couriers")


def load_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_load_dimension(seeded_warehouse(spark, tables_dir, "restaurants"), "dds_restaurants", "stg_restaurants")


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, "deliveries")
    run_load_dimension(wh, "dds_couriers", "stg_couriers")
    return run_load_deliveries(wh, "quarantine")


def validated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery table after a load that publishes all or nothing; a failure is logged with its counts per rule."""
    wh = seeded_warehouse(spark, tables_dir, "publish")
    try:
        return run_validated_publish(wh)
    except PublishError as err:
        log.warning("delivery load rejected: %s", err.violations)
        return wh.read("dds_deliveries")


def refresh_courier_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_refresh_ledger(seeded_warehouse(spark, tables_dir, "ledger"), L.COMPAT)


def refresh_courier_ledger_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_refresh_ledger(seeded_warehouse(spark, tables_dir, "ledger-monthly"), L.MONTHLY)


def incremental_ledger_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_incremental_ledger_monthly(seeded_warehouse(spark, tables_dir, "ledger-incremental"))


def warehouse_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir, "refresh")
    return run_warehouse_refresh(wh, wh.read("api_pages"), parse_as_of(as_of))


def paged_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = P.scan(read_table(spark, tables_dir, "api_pages"))
    report = scratch_location(spark, "failed-extracts")
    result.failed().write.parquet(report)
    log.warning("%d extracts failed; %s lists them", spark.read.parquet(report).count(), report)
    return result.records


def extract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "api_pages")
    return P.audit(pages, P.scan(pages))


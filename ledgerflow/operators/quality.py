"""Validation rules for staged records and the reasons a record is rejected.

Rules are column expressions evaluated in one pass over the flattened
records; rejects are reported with their provenance and every reason, and
only the count of rejects ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import coerce as C
from ledgerflow.operators import staging as S
from ledgerflow.operators.joins import DIMENSION_BROADCAST_ROWS, fits_broadcast, maybe_broadcast
from ledgerflow.schemas import DELIVERY_FIELDS, DELIVERY_TEXT_FIELDS, DIMENSION_FIELDS, DIMENSION_TEXT_FIELDS

# Reasons a delivery record is rejected, in report order.
DELIVERY_REASONS = (
    "missing_field", "bad_rate", "bad_number", "amount_overflow",
    "negative_sum", "bad_timestamp", "too_long", "unknown_courier",
)
DIMENSION_REASONS = ("missing_field", "too_long")
BAD_ENVELOPE = "bad_envelope"


def typed_deliveries(records: DataFrame) -> DataFrame:
    """Flattened delivery records with typed values and ``bad_fields``."""
    typed = {
        "order_ts": C.to_timestamp(F.col("order_ts")),
        "delivery_ts": C.to_timestamp(F.col("delivery_ts")),
        "rate": C.to_rate(F.col("rate")),
        "sum": C.to_money(F.col("sum")),
        "tip_sum": C.to_money(F.col("tip_sum")),
    }
    bad = F.concat_ws(",", *[F.when(C.failed(F.col(f), typed[f]), F.lit(f)) for f in typed])
    cols = [F.col(c) for c in records.columns if c not in typed]
    return records.select(
        *cols,
        *[typed[f].alias(f) for f in typed],
        F.when(bad != F.lit(""), bad).alias("bad_fields"),
        *[F.col(f).alias(f"{f}_text") for f in typed],
    )


def delivery_rule_flags(typed: DataFrame, known_couriers: DataFrame | None) -> DataFrame:
    """Add one boolean column per reason to typed records (``*_text`` columns required).

    ``known_couriers`` has a single ``courier_id`` column; it is joined with a
    broadcast only when its checked size allows, otherwise by shuffle, where
    AQE splits a hot courier's partition.
    """
    t = F.col
    flags: dict[str, Column] = {
        "missing_field": F.lit(False),
        "bad_rate": C.failed(t("rate_text"), t("rate")),
        "bad_number": (t("sum_text").isNotNull() & ~C.is_number(t("sum_text")))
        | (t("tip_sum_text").isNotNull() & ~C.is_number(t("tip_sum_text"))),
        "amount_overflow": C.money_overflows(t("sum_text")) | C.money_overflows(t("tip_sum_text")),
        "negative_sum": F.coalesce(t("sum") < F.lit(0), F.lit(False)),
        "bad_timestamp": C.failed(t("order_ts_text"), t("order_ts"))
        | C.failed(t("delivery_ts_text"), t("delivery_ts")),
        "too_long": F.lit(False),
    }
    texts = {f: (t(f + "_text") if f + "_text" in typed.columns else t(f)) for f in DELIVERY_FIELDS}
    missing = F.lit(False)
    for f in DELIVERY_FIELDS:
        missing = missing | texts[f].isNull()
    flags["missing_field"] = missing
    long_ = F.lit(False)
    for f in DELIVERY_TEXT_FIELDS:
        long_ = long_ | C.too_wide(t(f))
    flags["too_long"] = long_
    out = typed.select("*", *[v.alias("_r_" + k) for k, v in flags.items()])
    if known_couriers is None:
        return out.withColumn("_r_unknown_courier", F.lit(False))
    known = known_couriers.select("courier_id").distinct().withColumn("_known", F.lit(True))
    small = fits_broadcast(known, DIMENSION_BROADCAST_ROWS)
    out = out.join(maybe_broadcast(known, small), "courier_id", "left")
    return out.withColumn("_r_unknown_courier", t("courier_id").isNotNull() & t("_known").isNull()).drop("_known")


def reasons_column(prefix: str = "_r_", reasons=DELIVERY_REASONS) -> Column:
    """The array of reasons whose flag is set, in report order."""
    return F.filter(
        F.array(*[F.when(F.col(prefix + r), F.lit(r)) for r in reasons]),
        lambda x: x.isNotNull(),
    )


def valid_dimension_records(records: DataFrame) -> DataFrame:
    """Courier or restaurant records that pass: both fields present and at most 255 wide."""
    cond = F.lit(True)
    for f in DIMENSION_FIELDS:
        cond = cond & F.col(f).isNotNull()
    for f in DIMENSION_TEXT_FIELDS:
        cond = cond & ~C.too_wide(F.col(f))
    return records.filter(cond)


def dimension_rejects(records: DataFrame) -> DataFrame:
    """Invalid dimension records with their reasons."""
    missing = F.lit(False)
    for f in DIMENSION_FIELDS:
        missing = missing | F.col(f).isNull()
    long_ = F.lit(False)
    for f in DIMENSION_TEXT_FIELDS:
        long_ = long_ | C.too_wide(F.col(f))
    flagged = records.select("*", missing.alias("_r_missing_field"), long_.alias("_r_too_long"))
    with_reasons = flagged.withColumn("reasons", reasons_column(reasons=DIMENSION_REASONS))
    return with_reasons.filter(F.size("reasons") > 0).select(
        "staging_id", "array_pos", "_id", F.explode("reasons").alias("reason"))


def known_courier_ids(stored_couriers: DataFrame, staged_couriers: DataFrame) -> DataFrame:
    """Courier ids the same run's courier load yields: stored plus valid staged ones."""
    staged = valid_dimension_records(S.flatten_couriers(staged_couriers)).select(F.col("_id").alias("courier_id"))
    return stored_couriers.select(F.col("_id").alias("courier_id")).unionByName(staged).distinct()


def checked_deliveries(staged_deliveries: DataFrame, known_couriers: DataFrame | None) -> DataFrame:
    """Typed delivery records with a ``reasons`` array (empty when valid)."""
    typed = typed_deliveries(S.flatten_deliveries(staged_deliveries))
    flagged = delivery_rule_flags(typed, known_couriers)
    out = flagged.withColumn("reasons", reasons_column())
    return out.drop(*[c for c in out.columns if c.startswith("_r_")])


def delivery_quarantine(staged_deliveries: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per (rejected item, reason); whole bad values have a NULL position."""
    records = checked.filter(F.size("reasons") > 0).select(
        "staging_id", "array_pos", "order_id", F.explode("reasons").alias("reason"))
    envelopes = S.bad_envelopes(staged_deliveries).select(
        F.col("id").alias("staging_id"), F.lit(None).cast("int").alias("array_pos"),
        F.lit(None).cast("string").alias("order_id"), F.lit(BAD_ENVELOPE).alias("reason"))
    return records.unionByName(envelopes)

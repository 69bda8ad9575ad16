"""Flattening staged envelopes into records, with provenance.

A record keeps the staging row's ``id`` (as ``staging_id``), its
``update_ts`` and its 0-based position in the array, which together order
versions of the same key across overlapping snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import envelope as E
from ledgerflow.schemas import DELIVERY_FIELDS, DIMENSION_FIELDS

PROVENANCE = ("staging_id", "update_ts", "array_pos")


def dealt_out(staged: DataFrame) -> DataFrame:
    """The same rows spread over tasks: one file may hold all envelopes, and one envelope many records."""
    return staged.select("id", "update_ts", "value").repartition("id", "update_ts", "value")


def parse_status(staged: DataFrame) -> DataFrame:
    """Per staged row: id, update_ts, status and record count (NULL unless ``ok``)."""
    status = E.envelope_status(F.col("value"))
    count = F.when(status == F.lit(E.OK), F.coalesce(F.size(E.objects_elements(F.col("value"))), F.lit(0)))
    return staged.select("id", "update_ts", status.alias("status"), count.cast("int").alias("record_count"))


def flatten(staged: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per element of every valid envelope: provenance plus text fields.

    NULL, ``{}`` and empty or null arrays give no rows; malformed values and
    non-array ``objects`` give none either (see :func:`parse_status`).
    """
    # Parsed inside the explode, a record is parsed once, however often later rules use its fields.
    records = F.transform(E.objects_elements(F.col("value")), lambda element: E.record_fields(element, fields))
    valid = F.when(E.is_complete_object(F.col("value")), records)
    exploded = dealt_out(staged).select(
        F.col("id").alias("staging_id"), "update_ts", F.posexplode(valid).alias("array_pos", "record"))
    return exploded.select(
        "staging_id", "update_ts", F.col("array_pos").cast("int").alias("array_pos"),
        *[F.col("record")[f].alias(f) for f in fields],
    )


def flatten_couriers(staged: DataFrame) -> DataFrame:
    return flatten(staged, DIMENSION_FIELDS)


def flatten_restaurants(staged: DataFrame) -> DataFrame:
    return flatten(staged, DIMENSION_FIELDS)


def flatten_deliveries(staged: DataFrame) -> DataFrame:
    return flatten(staged, DELIVERY_FIELDS)


def bad_envelopes(staged: DataFrame) -> DataFrame:
    """Staged rows rejected whole: malformed text or a non-array ``objects``."""
    status = E.envelope_status(F.col("value"))
    bad = F.when(status.isin(E.MALFORMED, E.NOT_ARRAY), F.array(status))
    # A filter would run before rows are dealt out.
    return dealt_out(staged).select("id", "update_ts", F.explode(bad).alias("status"))

"""Following live paged endpoints into the detail tables and the monthly ledger."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import MONTHLY
from ledgerflow.plans.warehouse_jobs import run_refresh_ledger
from ledgerflow.streaming.common import materialise, run_until_caught_up
from ledgerflow.streaming.jobs import apply_feeds
from ledgerflow.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED, REFUSED = "live_staging", "refused_sources"
ROUNDS = 20


def live_ledger_stream(wh: Warehouse, records: DataFrame, sources: DataFrame, checkpoint: str, rounds: int = ROUNDS) -> DataFrame:
    """The monthly ledger after everything that the endpoints hold has been loaded.

    ``records`` is a stream of the format ``paged_api``; ``sources`` has each
    source's ``source_id``, ``feed`` (couriers, restaurants or deliveries) and
    ``update_ts``, its start in UTC.  Of two versions of a record the one from
    the later source wins, then the one with the larger ``source_id``, then the
    later position.  Records lie in ``live_staging`` until they are loaded;
    ``refused_sources`` lists those that refuse their key.  When an endpoint
    fails, the stream goes on from its checkpoint, up to ``rounds`` times.
    """
    def handle(rows: DataFrame, batch: str) -> None:
        # Each use of the batch would request all its records again.
        rows = materialise(rows)
        wh.append_batch(REFUSED, rows.where("error is not null").select("source_id", "error"), batch)
        record_id = F.shiftleft("source_id", 32) + F.col("record_offset")
        value = F.concat(F.lit('{"objects": ['), "record", F.lit("]}"))
        # One row for each endpoint.
        staged = rows.where("record is not null").join(F.broadcast(sources), "source_id").select(
            "feed", record_id.alias("id"), "update_ts", value.alias("value"))
        wh.append_batch(STAGED, staged, batch)
        apply_feeds(wh, staged, batch)

    for left in reversed(range(rounds)):
        try:
            run_until_caught_up(records, handle, checkpoint)
            break
        except StreamingQueryException as error:
            if not left:
                raise
            log.warning("an endpoint or load failed, going on from the checkpoint: %s", type(error).__name__)
    ledger = run_refresh_ledger(wh, MONTHLY)
    wh.publish(STAGED, wh.read(STAGED).limit(0))
    return ledger

import pytest

from pyspark.sql import functions as F

from ledgerflow.operators.quality import checked_deliveries
from ledgerflow.schemas import STAGING_DDL

NUMERIC = ("rate", "sum", "tip_sum")
CASES = {
    "flatten_couriers": (),
    "flatten_restaurants": (),
    "flatten_deliveries": NUMERIC,
    "envelope_parse_status": (),
    "sort_by_key": (),
    "latest_per_key": NUMERIC,
    "check_not_null": (),
}


def test_records_are_dealt_out_and_parsed_once(spark):
    valid = checked_deliveries(spark.createDataFrame([], STAGING_DDL).union(spark.range(1).selectExpr(
        "id", "localtimestamp()", "string(id)")), None).filter(F.size("reasons") == 0)
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    # Two parses check the envelope, one finds its records and one reads their fields.
    assert plan.count("from_json(") == 4
    assert "from_json(" not in plan[plan.index("RepartitionByExpression"):]

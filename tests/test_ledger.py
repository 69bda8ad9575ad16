import pytest

from ledgerflow.plans import ledger_reports as Q
from ledgerflow.plans import reference_sql
from tests.compare import assert_same

EXACT = [
    "courier_ledger", "courier_ledger_monthly", "monthly_courier_totals", "distinct_courier_months",
    "courier_rating_tiers", "window_month_count", "window_month_sum", "window_courier_rating",
    "window_courier_sum", "window_courier_tips", "lookback_scan", "delivery_time_stats",
    "monthly_settlement_summary", "tariff_impact",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["courier_ledger", "courier_ledger_monthly"])
def test_odd_tables(spark, odd, name):
    df = getattr(Q, name)(spark, odd)
    assert_same(df, odd, reference_sql(name))

"""The constraint audit on tables made up to break every rule."""

from ledgerflow.plans.integrity import warehouse_integrity_audit
from ledgerflow.plans.ledger_reports import monthly_settlement_summary, tariff_impact
from ledgerflow.session import scratch_location
from ledgerflow.sources.tables import read_table

BROKEN = {
    "dds_couriers": ["'a', 'Ann'", "'a', 'Bob'", "null, null", "'b', repeat('x', 256)", "'c', rpad('y', 300, ' ')"],
    "dds_restaurants": ["'r', 'Roma'"],
    "dds_deliveries": ["1L, 'o1', 'a', -5", "1L, 'o2', 'zz', 3", "2L, 'o2', null, 3", "3L, 'o3', 'c', 0"],
    "dm_courier_ledger": ["1L, 'a', 2024, 13", "2L, 'a', 2024, 13", "3L, 'a', 2024, 1"],
}
NAMES = {"dds_couriers": "_id, name", "dds_restaurants": "_id, name", "dds_deliveries": "id, order_id, courier_id, sum",
         "dm_courier_ledger": "id, courier_id, settlement_year, settlement_month"}


def test_every_rule_counts_its_rows_once(spark, sf0001):
    folder = scratch_location(spark, "broken")
    for name, rows in BROKEN.items():
        given = spark.sql(f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} AS t({NAMES[name]})")
        like = read_table(spark, sf0001, name)
        filler = like.limit(1).drop(*given.columns)
        full = given.join(filler, how="cross") if filler.columns else given
        full.select(*(full[f.name].cast(f.dataType) for f in like.schema)).write.parquet(f"{folder}/{name}.parquet")
    found = {(r.table_name, r.rule): (r.rows_checked, r.violations) for r in warehouse_integrity_audit(spark, folder).collect()}
    assert found == {
        ("dds_couriers", "not_null"): (5, 1), ("dds_couriers", "too_long"): (5, 1), ("dds_couriers", "unique"): (5, 2),
        ("dds_restaurants", "not_null"): (1, 0), ("dds_restaurants", "too_long"): (1, 0), ("dds_restaurants", "unique"): (1, 0),
        ("dds_deliveries", "not_null"): (4, 1), ("dds_deliveries", "too_long"): (4, 0), ("dds_deliveries", "unique"): (4, 3),
        ("dds_deliveries", "range"): (4, 1), ("dds_deliveries", "foreign_key"): (4, 1),
        ("dm_courier_ledger", "not_null"): (3, 0), ("dm_courier_ledger", "too_long"): (3, 0),
        ("dm_courier_ledger", "unique"): (3, 2), ("dm_courier_ledger", "range"): (3, 2),
    }


def test_tariff_impact_agrees_with_the_monthly_summary(spark, sf001):
    same = tariff_impact(spark, sf001, ("0.95", "0.93", "0.92", "0.90"))
    assert same.where("difference != 0").count() == 0
    paid = same.groupBy("settlement_year", "settlement_month").sum("current_payout").collect()
    summary = monthly_settlement_summary(spark, sf001).select("settlement_year", "settlement_month", "courier_order_sum").collect()
    assert sorted(map(tuple, paid)) == sorted(map(tuple, summary))

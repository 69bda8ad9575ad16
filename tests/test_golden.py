"""Worked ledger cases with small made-up couriers and deliveries."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import ledger as L
from ledgerflow.schemas import DELIVERIES_DDL

COURIERS = [("c1", "Анна"), ("c2", "Борис"), ("c3", "Вера"), ("c4", "Глеб"), ("c5", "Дина")]
ORDERS = [
    ("o1", "2023-04-10 12:00:00", "c1", 3, "1000.00", "100.00"),
    ("o2", "2023-05-02 12:00:00", "c1", 4, "500.00", "0.00"),
    ("o3", "2023-04-30 23:59:59.999999", "c2", 4, "200.10", "10.10"),
    ("o4", "2023-04-15 12:00:00", "c3", 4, "300.00", "30.00"),
    ("o5", "2024-04-01 12:00:00", "c3", 5, "700.00", "20.00"),
    ("o6", "2023-05-01 00:00:00", "c4", 5, "60.00", "0.10"),
    ("o7", "2023-05-20 12:00:00", "c4", 5, "40.05", "0.00"),
]


def deliveries(spark, orders):
    rows = []
    for i, (oid, ts, cid, rate, s, tip) in enumerate(orders, start=1):
        t = dt.datetime.fromisoformat(ts)
        rows.append((i, oid, t, "d" + oid[1:], cid, f"ул. Лесная, {oid[1:]}", t + dt.timedelta(minutes=30),
                     rate, D(s), D(tip)))
    return spark.createDataFrame(rows, DELIVERIES_DDL)


def couriers(spark):
    return spark.createDataFrame(COURIERS, "_id string, name string")


def as_dict(df):
    out = {}
    for r in df.collect():
        out[(r.courier_id, r.settlement_year, r.settlement_month)] = (
            r.orders_count, r.orders_total_sum, r.rate_avg, r.order_processing_fee,
            r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum)
    return out


COMPAT = {
    ("c1", 2023, 4): (4, D("2200.10"), D("3.50"), D("550.03"), D("1425.00"), D("100.00"), D("1520.00")),
    ("c1", 2023, 5): (3, D("600.05"), D("3.50"), D("150.01"), D("1425.00"), D("100.00"), D("1520.00")),
    ("c2", 2023, 4): (4, D("2200.10"), D("4.00"), D("550.03"), D("186.09"), D("10.10"), D("195.69")),
    ("c3", 2023, 4): (4, D("2200.10"), D("4.50"), D("550.03"), D("920.00"), D("50.00"), D("967.50")),
    ("c3", 2024, 4): (4, D("2200.10"), D("4.50"), D("550.03"), D("920.00"), D("50.00"), D("967.50")),
    ("c4", 2023, 5): (3, D("600.05"), D("5.00"), D("150.01"), D("90.05"), D("0.10"), D("90.14")),
}
MONTHLY = {
    ("c1", 2023, 4): (1, D("1000.00"), D("3.00"), D("250.00"), D("950.00"), D("100.00"), D("1045.00")),
    ("c1", 2023, 5): (1, D("500.00"), D("4.00"), D("125.00"), D("465.00"), D("0.00"), D("465.00")),
    ("c2", 2023, 4): (1, D("200.10"), D("4.00"), D("50.03"), D("186.09"), D("10.10"), D("195.69")),
    ("c3", 2023, 4): (1, D("300.00"), D("4.00"), D("75.00"), D("279.00"), D("30.00"), D("307.50")),
    ("c3", 2024, 4): (1, D("700.00"), D("5.00"), D("175.00"), D("630.00"), D("20.00"), D("649.00")),
    ("c4", 2023, 5): (2, D("100.05"), D("5.00"), D("25.01"), D("90.05"), D("0.10"), D("90.14")),
}


@pytest.mark.parametrize("mode,expected", [(L.COMPAT, COMPAT), (L.MONTHLY, MONTHLY)])
def test_golden_ledgers(spark, mode, expected):
    got = as_dict(L.courier_ledger(deliveries(spark, ORDERS), couriers(spark), mode))
    assert got == expected


def test_mode_is_required(spark):
    with pytest.raises(ValueError):
        L.courier_ledger(deliveries(spark, ORDERS), couriers(spark), "all")


@pytest.mark.parametrize("ratings,rating,factor", [
    ({3: 1, 4: 1998}, "3.999", "0.95"),
    ({4: 1}, "4.000", "0.93"),
    ({4: 6, 5: 5}, "4.455", "0.93"),
    ({4: 51, 5: 50}, "4.495", "0.93"),
    ({4: 501, 5: 500}, "4.500", "0.92"),
    ({4: 5, 5: 43}, "4.896", "0.92"),
    ({4: 1, 5: 9}, "4.900", "0.90"),
])
def test_rating_tiers(spark, ratings, rating, factor):
    orders, n = [], 0
    for rate, count in ratings.items():
        for _ in range(count):
            n += 1
            orders.append((f"o{n}", "2023-04-10 12:00:00", "c1", rate, "10.00", "0.00"))
    r = L.courier_ratings(deliveries(spark, orders), couriers(spark)).first()
    assert (str(r.rating), str(r.payout_factor)) == (rating, factor)

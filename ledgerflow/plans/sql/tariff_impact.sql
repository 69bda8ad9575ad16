-- Payouts under the current and the reversed tariff, by month and rating tier.
WITH months AS (
    SELECT courier_id, year(order_ts)::INTEGER AS y, month(order_ts)::INTEGER AS m, sum("sum") AS total,
           CAST(round(CAST(sum(rate) AS DECIMAL(18,0)) / count(*), 3) AS DECIMAL(6,3)) AS r
    FROM dds_deliveries WHERE courier_id IN (SELECT _id FROM dds_couriers) GROUP BY ALL
),
tiers(tier, low, high, now, next) AS (
    VALUES (1, -1e9, 4, 0.95, 0.90), (2, 4, 4.5, 0.93, 0.92), (3, 4.5, 4.9, 0.92, 0.93), (4, 4.9, 1e9, 0.90, 0.95)
),
paid AS (
    SELECT y, m, tier, total, round(total * now::DECIMAL(3,2), 2) AS a, round(total * next::DECIMAL(3,2), 2) AS b
    FROM months JOIN tiers ON r >= low AND r < high
)
SELECT y AS settlement_year, m AS settlement_month, tier, count(*) AS couriers, sum(total)::DECIMAL(24,2) AS orders_total_sum,
       sum(a)::DECIMAL(24,2) AS current_payout, sum(b)::DECIMAL(24,2) AS new_payout, sum(b - a)::DECIMAL(24,2) AS difference
FROM paid GROUP BY y, m, tier

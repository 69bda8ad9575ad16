-- Company totals per settlement month: sums of the rounded monthly ledger rows.
WITH g AS (
    SELECT d.courier_id, year(d.order_ts) AS y, month(d.order_ts) AS m,
           count(*) AS n, sum(d.sum) AS total, sum(d.rate) AS rate_sum, sum(d.tip_sum) AS tips
    FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(sign(rate_sum) * ((2000 * abs(rate_sum) + n) // (2 * n)) AS DECIMAL(18,3)) * 0.001 AS rating FROM g
), f AS (
    SELECT *, CASE WHEN rating < 4 THEN 0.95 WHEN rating < 4.5 THEN 0.93 WHEN rating < 4.9 THEN 0.92 ELSE 0.90 END AS factor
    FROM r
), l AS (
    SELECT y, m, n, CAST(total AS DECIMAL(14,2)) AS total,
           CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS fee,
           CAST(round(total * factor, 2) AS DECIMAL(14,2)) AS payout,
           CAST(tips AS DECIMAL(14,2)) AS tips,
           CAST(round(total * factor + tips * 0.95, 2) AS DECIMAL(14,2)) AS reward
    FROM f
)
SELECT CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(count(*) AS BIGINT) AS couriers, CAST(sum(n) AS BIGINT) AS orders_count,
       CAST(sum(total) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(sum(fee) AS DECIMAL(24,2)) AS order_processing_fee,
       CAST(sum(payout) AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(sum(tips) AS DECIMAL(24,2)) AS courier_tips_sum,
       CAST(sum(reward) AS DECIMAL(24,2)) AS courier_reward_sum
FROM l GROUP BY 1, 2

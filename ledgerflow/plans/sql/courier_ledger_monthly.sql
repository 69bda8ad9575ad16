-- Monthly ledger: every measure over one courier's deliveries in one month.
WITH g AS (
    SELECT d.courier_id, c.name AS courier_name,
           year(d.order_ts) AS settlement_year, month(d.order_ts) AS settlement_month,
           count(*) AS n, sum(d.sum) AS total, sum(d.rate) AS rate_sum, sum(d.tip_sum) AS tips
    FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id
    GROUP BY ALL
), r AS (
    SELECT *, CAST(sign(rate_sum) * ((2000 * abs(rate_sum) + n) // (2 * n)) AS DECIMAL(18,3)) * 0.001 AS rating
    FROM g
), f AS (
    SELECT *, CASE WHEN rating < 4 THEN 0.95 WHEN rating < 4.5 THEN 0.93 WHEN rating < 4.9 THEN 0.92 ELSE 0.90 END AS factor
    FROM r
)
SELECT courier_id, courier_name,
       CAST(settlement_year AS INTEGER) AS settlement_year,
       CAST(settlement_month AS INTEGER) AS settlement_month,
       CAST(n AS INTEGER) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(round(rating, 2) AS DECIMAL(14,2)) AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(total * factor, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(total * factor + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM f

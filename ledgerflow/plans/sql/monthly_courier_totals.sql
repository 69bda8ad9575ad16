-- Raw per courier-month totals of the fact table, no dimension join.
SELECT courier_id,
       CAST(year(order_ts) AS INTEGER) AS settlement_year,
       CAST(month(order_ts) AS INTEGER) AS settlement_month,
       CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(sum) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(sum(tip_sum) AS DECIMAL(24,2)) AS tips_sum,
       CAST(sum(rate) AS BIGINT) AS rate_sum,
       CAST(CAST(sign(sum(rate)) * ((2000 * abs(sum(rate)) + count(*)) // (2 * count(*))) AS DECIMAL(18,3)) * 0.001 AS DECIMAL(10,3)) AS rate_avg
FROM dds_deliveries
GROUP BY 1, 2, 3

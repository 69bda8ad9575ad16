-- Per known delivery: its month number's order value and fee, unrounded.
SELECT d.order_id, CAST(month(d.order_ts) AS INTEGER) AS settlement_month,
       CAST(sum(d.sum) OVER (PARTITION BY month(d.order_ts)) AS DECIMAL(24,2)) AS month_total_sum,
       CAST(sum(d.sum) OVER (PARTITION BY month(d.order_ts)) * 0.25 AS DECIMAL(27,4)) AS month_fee
FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id

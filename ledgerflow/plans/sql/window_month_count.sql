-- Per known delivery: deliveries sharing its month number, any year or courier.
SELECT d.order_id, CAST(month(d.order_ts) AS INTEGER) AS settlement_month,
       CAST(count(*) OVER (PARTITION BY month(d.order_ts)) AS BIGINT) AS month_orders_count
FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id

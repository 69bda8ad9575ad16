-- Per known delivery: the courier's all-time count, rating sum and rating.
WITH w AS (
    SELECT d.order_id, d.courier_id,
           count(*) OVER (PARTITION BY d.courier_id) AS n,
           sum(d.rate) OVER (PARTITION BY d.courier_id) AS s
    FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id
)
SELECT order_id, courier_id, CAST(n AS BIGINT) AS courier_orders, CAST(s AS BIGINT) AS courier_rate_sum,
       CAST(CAST(sign(s) * ((2000 * abs(s) + n) // (2 * n)) AS DECIMAL(18,3)) * 0.001 AS DECIMAL(10,3)) AS courier_rating
FROM w

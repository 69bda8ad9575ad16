-- Per known delivery: the courier's all-time tips.
SELECT d.order_id, d.courier_id,
       CAST(sum(d.tip_sum) OVER (PARTITION BY d.courier_id) AS DECIMAL(24,2)) AS courier_tips_sum
FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id

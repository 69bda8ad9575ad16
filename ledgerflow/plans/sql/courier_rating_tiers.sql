-- All-time rating per known courier and the factor it earns.
WITH g AS (
    SELECT d.courier_id, c.name AS courier_name, count(*) AS n, sum(d.rate) AS s
    FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(CAST(sign(s) * ((2000 * abs(s) + n) // (2 * n)) AS DECIMAL(18,3)) * 0.001 AS DECIMAL(10,3)) AS rating FROM g
)
SELECT courier_id, courier_name, CAST(n AS BIGINT) AS orders_count, CAST(s AS BIGINT) AS rate_sum, rating,
       CAST(CASE WHEN rating < 4 THEN 0.95 WHEN rating < 4.5 THEN 0.93 WHEN rating < 4.9 THEN 0.92 ELSE 0.90 END AS DECIMAL(3,2)) AS payout_factor
FROM r

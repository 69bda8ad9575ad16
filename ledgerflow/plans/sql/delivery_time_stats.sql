-- Delivery duration in minutes per courier and settlement month.
WITH d AS (
    SELECT courier_id, year(order_ts) AS y, month(order_ts) AS m,
           (epoch_us(delivery_ts) - epoch_us(order_ts)) / 60000000.0 AS minutes
    FROM dds_deliveries
)
SELECT courier_id, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(min(minutes) AS DOUBLE) AS min_minutes, CAST(max(minutes) AS DOUBLE) AS max_minutes,
       CAST(avg(minutes) AS DOUBLE) AS mean_minutes,
       CAST(count(*) FILTER (WHERE minutes < 0) AS BIGINT) AS negative_count
FROM d GROUP BY 1, 2, 3

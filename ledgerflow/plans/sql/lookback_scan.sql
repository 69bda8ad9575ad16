-- Deliveries ordered at or after the run time (2024-07-01 02:30:00) minus seven days.
SELECT *, '2024-06-24 02:30:00' AS bound_text
FROM dds_deliveries
WHERE order_ts >= TIMESTAMP '2024-06-24 02:30:00'

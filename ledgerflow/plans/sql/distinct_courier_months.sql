-- Courier-months with at least one delivery by a known courier.
SELECT DISTINCT d.courier_id, c.name AS courier_name,
       CAST(year(d.order_ts) AS INTEGER) AS settlement_year,
       CAST(month(d.order_ts) AS INTEGER) AS settlement_month
FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id

-- One row of nine text fields per element of every valid staged delivery envelope.
WITH v AS (
    SELECT id, update_ts, value FROM stg_deliveries
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.objects') = 'ARRAY'
), e AS (
    SELECT id, update_ts, unnest(range(CAST(json_array_length(value, '$.objects') AS BIGINT))) AS pos, value FROM v
), r AS (
    SELECT id, update_ts, pos, json_extract(value, '$.objects[' || pos || ']') AS rec FROM e
)
SELECT id AS staging_id, update_ts, CAST(pos AS INTEGER) AS array_pos,
       rec ->> 'order_id' AS order_id, rec ->> 'order_ts' AS order_ts, rec ->> 'delivery_id' AS delivery_id,
       rec ->> 'courier_id' AS courier_id, rec ->> 'address' AS address, rec ->> 'delivery_ts' AS delivery_ts,
       rec ->> 'rate' AS rate, rec ->> 'sum' AS sum, rec ->> 'tip_sum' AS tip_sum
FROM r

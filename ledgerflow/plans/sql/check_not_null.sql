-- Required fields that are absent or JSON null in staged courier and delivery records.
WITH cv AS (
    SELECT id, value FROM stg_couriers
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.objects') = 'ARRAY'
), ce AS (
    SELECT id, unnest(range(CAST(json_array_length(value, '$.objects') AS BIGINT))) AS pos, value FROM cv
), cr AS (
    SELECT id, pos, json_extract(value, '$.objects[' || pos || ']') AS rec FROM ce
), dv AS (
    SELECT id, value FROM stg_deliveries
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.objects') = 'ARRAY'
), de AS (
    SELECT id, unnest(range(CAST(json_array_length(value, '$.objects') AS BIGINT))) AS pos, value FROM dv
), dr AS (
    SELECT id, pos, json_extract(value, '$.objects[' || pos || ']') AS rec FROM de
), fields AS (
    SELECT 'couriers' AS source, id, pos, rec, unnest(['_id', 'name']) AS field FROM cr
    UNION ALL
    SELECT 'deliveries', id, pos, rec, unnest(['order_id', 'order_ts', 'delivery_id', 'courier_id', 'address',
                                               'delivery_ts', 'rate', 'sum', 'tip_sum']) FROM dr
)
SELECT source, id AS staging_id, CAST(pos AS INTEGER) AS array_pos, field
FROM fields WHERE (rec ->> field) IS NULL

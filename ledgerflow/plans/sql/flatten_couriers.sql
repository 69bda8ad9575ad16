-- One text row per element of every staged couriers envelope whose objects is an array.
WITH v AS (
    SELECT id, update_ts, value FROM stg_couriers
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.objects') = 'ARRAY'
), e AS (
    SELECT id, update_ts, value, unnest(range(CAST(json_array_length(value, '$.objects') AS BIGINT))) AS pos FROM v
)
SELECT id AS staging_id, update_ts, CAST(pos AS INTEGER) AS array_pos,
       json_extract_string(value, '$.objects[' || pos || ']._id') AS _id,
       json_extract_string(value, '$.objects[' || pos || '].name') AS name
FROM e

-- Staged courier records in key order, NULL keys last, with their position.
WITH v AS (
    SELECT id, value FROM stg_couriers
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.objects') = 'ARRAY'
), e AS (
    SELECT id, value, unnest(range(CAST(json_array_length(value, '$.objects') AS BIGINT))) AS pos FROM v
), r AS (
    SELECT id AS staging_id, CAST(pos AS INTEGER) AS array_pos,
           json_extract_string(value, '$.objects[' || pos || ']._id') AS _id,
           json_extract_string(value, '$.objects[' || pos || '].name') AS name
    FROM e
)
SELECT CAST(row_number() OVER (ORDER BY _id COLLATE "C" ASC NULLS LAST, staging_id, array_pos) - 1 AS BIGINT) AS pos,
       staging_id, array_pos, _id, name
FROM r

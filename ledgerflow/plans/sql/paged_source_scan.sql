-- Records of every complete extract, walking offsets from 0 through the newest
-- status-200 page at each offset until an empty array.
WITH RECURSIVE ok AS (
    SELECT *, row_number() OVER (PARTITION BY extract_id, page_offset ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages WHERE status = 200
), cand AS (
    SELECT extract_id, endpoint, page_offset, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM ok WHERE rn = 1
), walk(extract_id, off) AS (
    SELECT DISTINCT extract_id, CAST(0 AS BIGINT) FROM api_pages
    UNION ALL
    SELECT w.extract_id, CAST(w.off + c.n AS BIGINT)
    FROM walk w JOIN cand c ON c.extract_id = w.extract_id AND c.page_offset = w.off
    WHERE c.n > 0
), complete AS (
    SELECT w.extract_id FROM walk w JOIN cand c ON c.extract_id = w.extract_id AND c.page_offset = w.off
    WHERE c.n = 0
), pages AS (
    SELECT c.* FROM walk w JOIN cand c ON c.extract_id = w.extract_id AND c.page_offset = w.off
    WHERE c.n > 0 AND w.extract_id IN (SELECT extract_id FROM complete)
), recs AS (
    SELECT extract_id, endpoint, page_offset, body, unnest(range(CAST(n AS BIGINT))) AS i FROM pages
)
SELECT extract_id, endpoint, CAST(page_offset + i AS BIGINT) AS record_offset,
       CAST(json_extract(body, '$[' || i || ']') AS VARCHAR) AS record
FROM recs

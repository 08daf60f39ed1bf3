-- Each list element with three maps from dotted paths: to texts, to integers and to flags.
-- uses: list_elements, record_leaves
SELECT response_id, record_no, texts, numbers, flags
FROM list_elements
LEFT JOIN (
    SELECT
        response_id,
        record_no,
        map(list(path), list(value)) AS texts,
        map(list(path), list(if(kind = 'integer', try_cast(value AS BIGINT), NULL))) AS numbers,
        map(list(path), list(if(kind = 'boolean', value = 'true', NULL))) AS flags
    FROM record_leaves
    GROUP BY response_id, record_no
) USING (response_id, record_no)

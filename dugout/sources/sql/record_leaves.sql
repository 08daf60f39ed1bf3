-- Each non-null field of each record, going down through objects.
-- uses: list_elements
WITH RECURSIVE nodes AS (
    SELECT response_id, record_no, NULL::VARCHAR AS path, element AS node
    FROM list_elements
    WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT
        response_id,
        record_no,
        concat_ws('.', path, unnest(json_keys(node))),
        unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT
    response_id,
    record_no,
    path,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'list'
        ELSE if(regexp_full_match(node::VARCHAR, '-?[0-9]+'), 'integer', 'decimal')
    END AS kind,
    node ->> '$' AS value
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')

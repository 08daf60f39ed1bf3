-- Each response once, with its fault, or else its list of records.
SELECT
    *,
    CASE WHEN fault IS NULL THEN json_array_length(list)::BIGINT END AS n_records
FROM (
    SELECT
        *,
        json_extract(try_cast(body AS JSON), '$."' || endpoint || '"') AS list,
        CASE
            WHEN status IS NULL THEN 'no_status'
            WHEN status <> 200 THEN 'bad_status'
            WHEN body IS NULL OR body = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
        END AS fault
    FROM (SELECT DISTINCT * FROM api_responses)
)

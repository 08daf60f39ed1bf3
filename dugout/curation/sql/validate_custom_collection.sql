WITH checked AS (
    SELECT
        'orders' AS table_name,
        o_orderkey AS order_key,
        NULL::INT AS line_number,
        if(o_custkey IS NULL OR o_orderdate IS NULL, ['required'], [])
            || if(o_totalprice <= 0, ['row_rule'], []) AS own_rules
    FROM orders
    UNION ALL
    SELECT
        'lineitem',
        l_orderkey,
        l_linenumber,
        if(count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1, ['primary_key'], [])
            || if(l_linenumber IS NULL OR l_partkey IS NULL, ['required'], [])
            || if(l_quantity <= 0, ['row_rule'], [])
    FROM lineitem
)
SELECT
    table_name,
    order_key,
    line_number,
    if(own_rules = [], ['shared_key'], own_rules) AS failed_rules
FROM checked
WHERE own_rules <> [] OR order_key IN (
    SELECT order_key
    FROM checked
    WHERE own_rules = []
    GROUP BY order_key
    HAVING count(DISTINCT table_name) = 1
)

-- Rows read, distinct rows and rows missing a required column per table and extract.
WITH parts AS (
    SELECT 'sales_territory' AS t, extract_date AS d, 1 AS n,
        (territory_id IS NULL OR name IS NULL OR extract_date IS NULL) AS bad, 0 AS k
    FROM sales_territory
    UNION ALL SELECT 'product_model', extract_date, 1,
        (product_model_id IS NULL OR name IS NULL OR extract_date IS NULL), 0 FROM product_model
    UNION ALL SELECT 'product', extract_date, 1,
        (product_id IS NULL OR name IS NULL OR list_price IS NULL OR standard_cost IS NULL
         OR extract_date IS NULL), 0 FROM product
    UNION ALL SELECT 'person', extract_date, 1,
        (business_entity_id IS NULL OR extract_date IS NULL), 0 FROM person
    UNION ALL SELECT 'store', extract_date, 1,
        (business_entity_id IS NULL OR name IS NULL OR extract_date IS NULL), 0 FROM store
    UNION ALL SELECT 'customer_account', extract_date, 1,
        (customer_id IS NULL OR extract_date IS NULL), 0 FROM customer_account
    UNION ALL SELECT 'employee', extract_date, 1,
        (business_entity_id IS NULL OR birth_date IS NULL OR hire_date IS NULL OR extract_date IS NULL), 0
    FROM employee
    UNION ALL SELECT 'sales_order_header', CAST(NULL AS DATE), 1,
        (sales_order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR modified_date IS NULL), 0
    FROM sales_order_header
    UNION ALL SELECT 'sales_order_detail', CAST(NULL AS DATE), 1,
        (sales_order_id IS NULL OR sales_order_detail_id IS NULL OR product_id IS NULL OR order_qty IS NULL
         OR unit_price IS NULL OR unit_price_discount IS NULL OR line_total IS NULL), 0
    FROM sales_order_detail
), counts AS (
    SELECT t, d, count(*) AS rows_read, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS rows_quarantined
    FROM parts GROUP BY t, d
), distincts AS (
    SELECT 'sales_territory' AS t, extract_date AS d, count(*) AS c FROM (SELECT DISTINCT * FROM sales_territory) GROUP BY 2
    UNION ALL SELECT 'product_model', extract_date, count(*) FROM (SELECT DISTINCT * FROM product_model) GROUP BY 2
    UNION ALL SELECT 'product', extract_date, count(*) FROM (SELECT DISTINCT * FROM product) GROUP BY 2
    UNION ALL SELECT 'person', extract_date, count(*) FROM (SELECT DISTINCT * FROM person) GROUP BY 2
    UNION ALL SELECT 'store', extract_date, count(*) FROM (SELECT DISTINCT * FROM store) GROUP BY 2
    UNION ALL SELECT 'customer_account', extract_date, count(*) FROM (SELECT DISTINCT * FROM customer_account) GROUP BY 2
    UNION ALL SELECT 'employee', extract_date, count(*) FROM (SELECT DISTINCT * FROM employee) GROUP BY 2
    UNION ALL SELECT 'sales_order_header', CAST(NULL AS DATE), count(*) FROM (SELECT DISTINCT * FROM sales_order_header)
    UNION ALL SELECT 'sales_order_detail', CAST(NULL AS DATE), count(*) FROM (SELECT DISTINCT * FROM sales_order_detail)
)
SELECT
    counts.t AS source_table,
    counts.d AS extract_date,
    CAST(counts.rows_read AS BIGINT) AS rows_read,
    CAST(distincts.c AS BIGINT) AS distinct_rows,
    CAST(counts.rows_quarantined AS BIGINT) AS rows_quarantined
FROM counts JOIN distincts ON counts.t = distincts.t AND counts.d IS NOT DISTINCT FROM distincts.d

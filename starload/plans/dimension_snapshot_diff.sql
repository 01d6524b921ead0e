-- Products new, deleted or changed between the first two extracts; text compared
-- without letter case and trailing spaces, costs exactly.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS n FROM (
        SELECT DISTINCT extract_date AS d FROM sales_territory
        WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL)
), staged AS (
    SELECT DISTINCT p.extract_date, p.product_id, p.name, m.name AS model,
        CAST(p.list_price AS DOUBLE) AS sale, CAST(p.standard_cost AS DOUBLE) AS cost
    FROM product p JOIN product_model m
      ON p.product_model_id = m.product_model_id AND p.extract_date = m.extract_date
    WHERE p.product_id IS NOT NULL AND p.name IS NOT NULL AND p.list_price IS NOT NULL
      AND p.standard_cost IS NOT NULL AND m.name IS NOT NULL
), o AS (
    SELECT * FROM staged WHERE extract_date = (SELECT d FROM days WHERE n = 1)
), n AS (
    SELECT * FROM staged WHERE extract_date = (SELECT d FROM days WHERE n = 2)
)
SELECT DISTINCT
    coalesce(o.product_id, n.product_id) AS ProductID,
    CASE WHEN o.product_id IS NULL THEN 'new'
         WHEN n.product_id IS NULL THEN 'deleted'
         ELSE 'changed' END AS change_kind
FROM o FULL OUTER JOIN n ON o.product_id = n.product_id
WHERE o.product_id IS NULL OR n.product_id IS NULL
   OR lower(rtrim(o.name)) IS DISTINCT FROM lower(rtrim(n.name))
   OR lower(rtrim(o.model)) IS DISTINCT FROM lower(rtrim(n.model))
   OR o.sale IS DISTINCT FROM n.sale
   OR o.cost IS DISTINCT FROM n.cost

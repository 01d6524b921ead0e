-- Staged products with a cost <= 0 per extract; first-load lines with quantity <= 0.
WITH day AS (
    SELECT min(extract_date) AS d FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), staged AS (
    SELECT DISTINCT p.extract_date, p.product_id,
        CAST(p.list_price AS DOUBLE) AS sale, CAST(p.standard_cost AS DOUBLE) AS cost
    FROM product p JOIN product_model m
      ON p.product_model_id = m.product_model_id AND p.extract_date = m.extract_date
    WHERE p.product_id IS NOT NULL AND p.name IS NOT NULL AND p.list_price IS NOT NULL
      AND p.standard_cost IS NOT NULL AND m.name IS NOT NULL
), h AS (
    SELECT * FROM sales_order_header
    WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND modified_date IS NOT NULL
), det AS (
    SELECT DISTINCT * FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
      AND order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
      AND line_total IS NOT NULL
), cost AS (
    SELECT DISTINCT product_id FROM product, day
    WHERE extract_date = day.d AND product_id IS NOT NULL AND name IS NOT NULL
      AND list_price IS NOT NULL AND standard_cost IS NOT NULL
)
SELECT DISTINCT 'product' AS kind, product_id AS id, extract_date AS ExtractDate
FROM staged WHERE sale <= 0 OR cost <= 0
UNION ALL
SELECT 'fact', det.sales_order_detail_id, CAST(NULL AS DATE)
FROM det
JOIN h ON det.sales_order_id = h.sales_order_id
JOIN cost ON det.product_id = cost.product_id
CROSS JOIN day
WHERE h.order_date <= CAST(day.d AS TIMESTAMP) AND h.modified_date < CAST(day.d + 1 AS TIMESTAMP)
  AND det.order_qty <= 0

-- Lines dated after the last load day (the latest extract day), per order day.
WITH last AS (
    SELECT max(extract_date) AS d FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), h AS (
    SELECT * FROM sales_order_header
    WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND modified_date IS NOT NULL
), det AS (
    SELECT DISTINCT sales_order_id, sales_order_detail_id, line_total FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
      AND order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
      AND line_total IS NOT NULL
)
SELECT
    CAST(h.order_date AS DATE) AS OrderDay,
    count(*) AS lines,
    count(DISTINCT h.sales_order_id) AS orders,
    sum(CAST(det.line_total AS DOUBLE)) AS revenue
FROM det JOIN h ON det.sales_order_id = h.sales_order_id CROSS JOIN last
WHERE h.order_date > CAST(last.d AS TIMESTAMP)
GROUP BY 1

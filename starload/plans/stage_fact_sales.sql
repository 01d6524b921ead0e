-- Lines of the first load day: dated on or before it, entered by its end,
-- priced with that extract's standard cost.
WITH day AS (
    SELECT min(extract_date) AS d FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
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
    SELECT product_id, max(standard_cost) AS standard_cost FROM product, day
    WHERE extract_date = day.d AND product_id IS NOT NULL AND name IS NOT NULL
      AND list_price IS NOT NULL AND standard_cost IS NOT NULL
    GROUP BY product_id
)
SELECT
    det.sales_order_detail_id AS SalesOrderDetailID,
    h.customer_id AS CustomerID,
    det.product_id AS ProductID,
    h.sales_person_id AS EmployeeID,
    h.territory_id AS TerritoryID,
    h.order_date AS OrderDate,
    CAST(det.line_total AS DOUBLE) AS Total,
    CAST(det.line_total - det.order_qty * cost.standard_cost AS DOUBLE) AS Profit,
    CAST(det.order_qty AS INTEGER) AS Quantity
FROM det
JOIN h ON det.sales_order_id = h.sales_order_id
JOIN cost ON det.product_id = cost.product_id
CROSS JOIN day
WHERE h.order_date <= CAST(day.d AS TIMESTAMP)
  AND h.modified_date < CAST(day.d + 1 AS TIMESTAMP)

-- Per load window: lines of products whose model is null or missing from that extract.
WITH days AS (
    SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (
        SELECT DISTINCT extract_date AS d FROM sales_territory
        WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL)
), h AS (
    SELECT * FROM sales_order_header
    WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND modified_date IS NOT NULL
), det AS (
    SELECT DISTINCT * FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
      AND order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
      AND line_total IS NOT NULL
), p AS (
    SELECT DISTINCT * FROM product
    WHERE product_id IS NOT NULL AND name IS NOT NULL AND list_price IS NOT NULL
      AND standard_cost IS NOT NULL AND extract_date IS NOT NULL
), m AS (
    SELECT DISTINCT product_model_id, extract_date FROM product_model
    WHERE product_model_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), no_model AS (
    SELECT DISTINCT p.extract_date, p.product_id FROM p
    LEFT JOIN m ON p.product_model_id = m.product_model_id AND p.extract_date = m.extract_date
    WHERE m.product_model_id IS NULL
)
SELECT
    CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS LoadDay,
    det.product_id AS ProductID,
    count(*) AS lines,
    sum(CAST(det.line_total AS DOUBLE)) AS revenue
FROM days
JOIN h ON h.order_date <= CAST(days.d AS TIMESTAMP)
      AND (days.prev IS NULL OR h.order_date > CAST(days.prev AS TIMESTAMP))
      AND h.modified_date < CAST(days.d + 1 AS TIMESTAMP)
JOIN det ON det.sales_order_id = h.sales_order_id
JOIN no_model ON no_model.product_id = det.product_id AND no_model.extract_date = days.d
GROUP BY ALL

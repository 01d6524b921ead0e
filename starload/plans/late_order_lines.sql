-- Lines whose order was entered on or after the day after the load covering its date.
WITH days AS (
    SELECT DISTINCT extract_date AS d FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), h AS (
    SELECT h.*, (SELECT min(d) FROM days WHERE h.order_date <= CAST(d AS TIMESTAMP)) AS covering
    FROM sales_order_header h
    WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND modified_date IS NOT NULL
), det AS (
    SELECT DISTINCT sales_order_id, sales_order_detail_id FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
      AND order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
      AND line_total IS NOT NULL
)
SELECT
    det.sales_order_detail_id AS SalesOrderDetailID,
    h.sales_order_id AS SalesOrderID,
    h.order_date AS OrderDate,
    h.modified_date AS EnteredAt,
    CAST(strftime(h.covering, '%Y%m%d') AS INTEGER) AS missed_load,
    CAST(date_diff('day', h.covering, CAST(h.modified_date AS DATE)) AS INTEGER) AS days_late
FROM det JOIN h ON det.sales_order_id = h.sales_order_id
WHERE h.covering IS NOT NULL AND h.modified_date >= CAST(h.covering + 1 AS TIMESTAMP)

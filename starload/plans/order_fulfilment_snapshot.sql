WITH statuses AS (
    SELECT DISTINCT sales_order_status_id AS id, sales_order_id, lower(rtrim(status)) AS status, changed_at
    FROM sales_order_status
    WHERE sales_order_status_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
), progress AS (
    SELECT sales_order_id,
        min(changed_at) FILTER (status = 'shipped') AS shipped,
        min(changed_at) FILTER (status = 'delivered') AS delivered
    FROM statuses GROUP BY sales_order_id
), latest AS (
    SELECT sales_order_id, status, changed_at FROM statuses
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY changed_at DESC, id DESC) = 1
), line_values AS (
    SELECT sales_order_id, count(*) AS lines, sum(line_total) AS revenue
    FROM (SELECT DISTINCT sales_order_id, sales_order_detail_id, line_total FROM sales_order_detail WHERE sales_order_detail_id IS NOT NULL)
    GROUP BY sales_order_id
), orders AS (
    SELECT DISTINCT sales_order_id, order_date, modified_date FROM sales_order_header WHERE sales_order_id IS NOT NULL
)
SELECT o.sales_order_id AS "SalesOrderID", order_date AS "OrderDate", modified_date AS "EnteredAt",
    shipped AS "ShippedAt", delivered AS "DeliveredAt",
    CASE WHEN l.status = 'void' THEN l.changed_at END AS "VoidedAt",
    coalesce(l.status, 'open') AS status,
    (epoch_us(shipped) - epoch_us(modified_date)) / 3.6e9 AS hours_to_ship,
    (epoch_us(delivered) - epoch_us(shipped)) / 3.6e9 AS hours_to_deliver,
    coalesce(lines, 0) AS lines, coalesce(revenue, 0)::DOUBLE AS revenue
FROM orders o
LEFT JOIN progress p ON p.sales_order_id = o.sales_order_id
LEFT JOIN latest l ON l.sales_order_id = o.sales_order_id
LEFT JOIN line_values v ON v.sales_order_id = o.sales_order_id

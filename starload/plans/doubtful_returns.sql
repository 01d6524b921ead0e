WITH latest AS (
    SELECT sales_order_id, lower(rtrim(status)) AS status FROM sales_order_status
    WHERE sales_order_status_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY changed_at DESC, sales_order_status_id DESC) = 1
), bought AS (
    SELECT DISTINCT d.sales_order_detail_id, d.order_qty, h.order_date, coalesce(l.status = 'void', false) AS void
    FROM sales_order_detail d
    JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN latest l ON l.sales_order_id = d.sales_order_id
    WHERE h.customer_id IS NOT NULL AND h.order_date IS NOT NULL AND h.modified_date IS NOT NULL AND d.product_id IS NOT NULL
        AND d.order_qty IS NOT NULL AND d.unit_price IS NOT NULL AND d.unit_price_discount IS NOT NULL AND d.line_total IS NOT NULL
), checked AS (
    SELECT r.*, b.order_qty,
        CASE WHEN b.sales_order_detail_id IS NULL THEN 'unknown_line'
            WHEN return_qty <= 0 THEN 'bad_quantity'
            WHEN return_date < order_date THEN 'before_order'
            WHEN void THEN 'void_order' END AS problem
    FROM (
        SELECT DISTINCT * FROM sales_return
        WHERE sales_return_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND return_qty IS NOT NULL AND return_date IS NOT NULL
    ) r
    LEFT JOIN bought b ON b.sales_order_detail_id = r.sales_order_detail_id
), summed AS (
    SELECT a.*, (
        SELECT sum(e.return_qty) FROM checked e
        WHERE e.sales_order_detail_id = a.sales_order_detail_id AND e.problem IS NULL
            AND (e.return_date, e.sales_return_id) <= (a.return_date, a.sales_return_id)
    ) AS units
    FROM checked a
)
SELECT sales_return_id AS "ReturnID", sales_order_detail_id AS "SalesOrderDetailID", return_qty::INTEGER AS "ReturnQty",
    coalesce(problem, 'too_many') AS problem
FROM summed WHERE problem IS NOT NULL OR units > order_qty

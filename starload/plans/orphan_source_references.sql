-- Source references that match no row of any extract; nulls are not orphans.
WITH det AS (
    SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL AND product_id IS NOT NULL
      AND order_qty IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
      AND line_total IS NOT NULL
), h AS (
    SELECT * FROM sales_order_header
    WHERE sales_order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND modified_date IS NOT NULL
), products AS (
    SELECT DISTINCT product_id FROM product
    WHERE product_id IS NOT NULL AND name IS NOT NULL AND list_price IS NOT NULL
      AND standard_cost IS NOT NULL AND extract_date IS NOT NULL
), accounts AS (
    SELECT DISTINCT customer_id FROM customer_account WHERE customer_id IS NOT NULL AND extract_date IS NOT NULL
), sellers AS (
    SELECT DISTINCT business_entity_id FROM employee
    WHERE business_entity_id IS NOT NULL AND birth_date IS NOT NULL AND hire_date IS NOT NULL
      AND extract_date IS NOT NULL
), territories AS (
    SELECT DISTINCT territory_id FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
)
SELECT DISTINCT 'detail_order' AS check_name, sales_order_detail_id AS row_id, sales_order_id AS ref_id
FROM det WHERE sales_order_id NOT IN (SELECT sales_order_id FROM h)
UNION
SELECT DISTINCT 'detail_product', sales_order_detail_id, product_id
FROM det WHERE product_id NOT IN (SELECT product_id FROM products)
UNION
SELECT DISTINCT 'order_customer', sales_order_id, customer_id
FROM h WHERE customer_id NOT IN (SELECT customer_id FROM accounts)
UNION
SELECT DISTINCT 'order_seller', sales_order_id, sales_person_id
FROM h WHERE sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT business_entity_id FROM sellers)
UNION
SELECT DISTINCT 'order_territory', sales_order_id, territory_id
FROM h WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territories)

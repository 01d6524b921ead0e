-- Accounts staged with both a named person row and a store row, per extract.
WITH a AS (
    SELECT DISTINCT * FROM customer_account WHERE customer_id IS NOT NULL AND extract_date IS NOT NULL
), t AS (
    SELECT DISTINCT * FROM sales_territory
    WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), p AS (
    SELECT DISTINCT * FROM person WHERE business_entity_id IS NOT NULL AND extract_date IS NOT NULL
), s AS (
    SELECT DISTINCT * FROM store
    WHERE business_entity_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
), located AS (
    SELECT a.* FROM a JOIN t ON a.territory_id = t.territory_id AND a.extract_date = t.extract_date
)
SELECT DISTINCT
    l.extract_date AS ExtractDate,
    l.customer_id AS CustomerID,
    coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS person_name,
    s.name AS store_name
FROM located l
JOIN p ON l.person_id = p.business_entity_id AND l.extract_date = p.extract_date
JOIN s ON l.store_id = s.business_entity_id AND l.extract_date = s.extract_date
WHERE NOT (p.first_name IS NULL AND p.last_name IS NULL)

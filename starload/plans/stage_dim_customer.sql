-- Person and store rows of each account whose links exist in the same extract.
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
)
SELECT
    a.extract_date AS ExtractDate,
    a.customer_id AS CustomerID,
    CASE WHEN p.first_name IS NULL AND p.last_name IS NULL THEN 'ST' ELSE 'IN' END AS Type,
    p.first_name AS FirstName,
    p.last_name AS LastName,
    CAST(NULL AS VARCHAR) AS StoreName,
    CASE WHEN p.first_name IS NULL AND p.last_name IS NULL THEN NULL
         ELSE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END AS Name,
    t.country_region_code AS CountryCode,
    t.name AS TerritoryName
FROM a
JOIN t ON a.territory_id = t.territory_id AND a.extract_date = t.extract_date
JOIN p ON a.person_id = p.business_entity_id AND a.extract_date = p.extract_date
UNION ALL
SELECT
    a.extract_date,
    a.customer_id,
    'ST',
    CAST(NULL AS VARCHAR),
    CAST(NULL AS VARCHAR),
    s.name,
    s.name,
    t.country_region_code,
    t.name
FROM a
JOIN t ON a.territory_id = t.territory_id AND a.extract_date = t.extract_date
JOIN s ON a.store_id = s.business_entity_id AND a.extract_date = s.extract_date

-- One row per territory and extract, text exactly as stored.
SELECT DISTINCT
    extract_date AS ExtractDate,
    territory_id AS TerritoryID,
    name AS Name,
    country_region_code AS CountryCode,
    group_name AS "Group"
FROM sales_territory
WHERE territory_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL

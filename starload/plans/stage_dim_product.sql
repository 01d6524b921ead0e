-- Products whose model exists in the same extract, prices as doubles.
WITH p AS (
    SELECT DISTINCT * FROM product
    WHERE product_id IS NOT NULL AND name IS NOT NULL AND list_price IS NOT NULL
      AND standard_cost IS NOT NULL AND extract_date IS NOT NULL
), m AS (
    SELECT DISTINCT * FROM product_model
    WHERE product_model_id IS NOT NULL AND name IS NOT NULL AND extract_date IS NOT NULL
)
SELECT DISTINCT
    p.extract_date AS ExtractDate,
    p.product_id AS ProductID,
    p.name AS Name,
    m.name AS Model,
    CAST(p.list_price AS DOUBLE) AS SaleCost,
    CAST(p.standard_cost AS DOUBLE) AS ProductionCost
FROM p JOIN m ON p.product_model_id = m.product_model_id AND p.extract_date = m.extract_date

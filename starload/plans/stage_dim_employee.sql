-- Employees with a person row; whole 365.25-day years, truncated toward zero.
WITH e AS (
    SELECT DISTINCT * FROM employee
    WHERE business_entity_id IS NOT NULL AND birth_date IS NOT NULL AND hire_date IS NOT NULL
      AND extract_date IS NOT NULL
), p AS (
    SELECT DISTINCT * FROM person WHERE business_entity_id IS NOT NULL AND extract_date IS NOT NULL
)
SELECT DISTINCT
    e.extract_date AS ExtractDate,
    e.business_entity_id AS EmployeeID,
    coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS Name,
    CAST(trunc(date_diff('day', e.birth_date, e.extract_date) * 24 / 8766.0) AS INTEGER) AS Age,
    CAST(trunc(date_diff('day', e.hire_date, e.extract_date) * 24 / 8766.0) AS INTEGER) AS YearsOfExperience,
    e.gender AS Gender
FROM e JOIN p ON e.business_entity_id = p.business_entity_id AND e.extract_date = p.extract_date

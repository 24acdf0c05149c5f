-- Business types and area codes of either split, and where they occur.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code
    FROM leads
),
counts AS (
    SELECT feature, coalesce(level, 'NA_Val') AS level,
        count(*) FILTER (split = 'train') AS train_samples, count(*) FILTER (split = 'test') AS test_samples
    FROM once UNPIVOT INCLUDE NULLS (level FOR feature IN (type_of_business, area_code))
    GROUP BY ALL
)
SELECT *,
    CASE WHEN train_samples = 0 THEN 'test_only' WHEN test_samples = 0 THEN 'train_only' ELSE 'both' END AS presence
FROM counts

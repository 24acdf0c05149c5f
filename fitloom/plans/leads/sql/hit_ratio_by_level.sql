-- The training hit ratio per level of each categorical feature.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code,
        CASE
            WHEN website IS NULL THEN 'none'
            WHEN website LIKE '_%org%' THEN 'org'
            WHEN website LIKE '_%net%' THEN 'net'
            WHEN website LIKE '_%com%' THEN 'com'
            ELSE 'other'
        END AS extension
    FROM leads
)
SELECT feature, coalesce(level, 'NA_Val') AS level, count(*) AS samples, count(*) FILTER (sale) AS sales,
    avg(sale::INT) AS hit_ratio
FROM once UNPIVOT INCLUDE NULLS (level FOR feature IN (type_of_business, contact, area_code, extension))
WHERE split = 'train' AND sale IS NOT NULL
GROUP BY ALL

-- The numbered training levels of the three one-hot features.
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
),
melted AS (
    SELECT * FROM once UNPIVOT INCLUDE NULLS (level FOR feature IN (type_of_business, area_code, extension))
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY level NULLS FIRST)::INT AS level_index, level,
    count(*) AS samples
FROM melted
WHERE split = 'train'
GROUP BY feature, level

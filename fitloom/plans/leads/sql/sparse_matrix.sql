-- The non-zero cells of three numeric columns and three one-hot blocks.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code,
        list_position(['general line', 'other', 'manager', 'owner'], contact) AS contact_code,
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
),
indicators AS (
    SELECT feature, level, 3 + row_number() OVER (
        ORDER BY list_position(['type_of_business', 'area_code', 'extension'], feature), level NULLS FIRST
    ) AS column_index
    FROM melted
    WHERE split = 'train'
    GROUP BY feature, level
),
cells AS (
    SELECT lead_id, split, 1 AS column_index, contact_code::DOUBLE AS cell_value FROM once
    UNION ALL SELECT lead_id, split, 2, facebook_likes FROM once
    UNION ALL SELECT lead_id, split, 3, twitter_followers FROM once
    UNION ALL SELECT lead_id, split, column_index, 1
    FROM melted m JOIN indicators i ON m.feature = i.feature AND m.level IS NOT DISTINCT FROM i.level
)
SELECT lead_id, column_index::INT AS column_index, split, cell_value,
    (SELECT 3 + count(*) FROM indicators)::INT AS width
FROM cells
WHERE cell_value IS DISTINCT FROM 0

-- Places that are filed under more than one parent.
WITH links AS (
    SELECT 'city' AS level, city_id AS child_id, region_id AS parent_id FROM incomes
    UNION ALL SELECT 'region', region_id, country_id FROM incomes
)
SELECT level, child_id, parent_id, count(*) AS samples, count(*) / sum(count(*)) OVER child AS share
FROM links
WHERE child_id IS NOT NULL AND parent_id IS NOT NULL
GROUP BY level, child_id, parent_id
WINDOW child AS (PARTITION BY level, child_id)
QUALIFY count(*) OVER child > 1

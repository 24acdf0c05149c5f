-- Numbered places of both splits, with counts and mean training incomes.
WITH placed AS (
    SELECT *, 'country' AS level, country_id AS level_id FROM incomes
    UNION ALL SELECT *, 'region', region_id FROM incomes
    UNION ALL SELECT *, 'city', city_id FROM incomes
)
SELECT level, row_number() OVER (PARTITION BY level ORDER BY level_id NULLS FIRST) AS level_index, level_id,
    count(*) AS samples, avg(income) FILTER (split = 'train') AS avg_income
FROM placed
GROUP BY level, level_id

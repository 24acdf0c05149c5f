-- The count and mean income of every place once all rows have arrived.
WITH placed AS (
    SELECT *, 'country' AS level, country_id AS level_id FROM incomes
    UNION ALL SELECT *, 'region', region_id FROM incomes
    UNION ALL SELECT *, 'city', city_id FROM incomes
)
SELECT level, level_id, count(*) AS samples, avg(income) AS avg_income
FROM placed
WHERE split = 'train' AND income IS NOT NULL
GROUP BY level, level_id

-- Training counts and mean incomes of each test row's places.
WITH training AS (
    SELECT * FROM incomes WHERE split = 'train' AND income IS NOT NULL
),
country AS (
    SELECT country_id AS id, count(*) AS country_count, avg(income) AS country_avg FROM training GROUP BY id
),
region AS (
    SELECT region_id AS id, count(*) AS region_count, avg(income) AS region_avg FROM training GROUP BY id
),
city AS (
    SELECT city_id AS id, count(*) AS city_count, avg(income) AS city_avg FROM training GROUP BY id
)
SELECT person_id, income AS income_truth, country_count, country_avg, region_count, region_avg, city_count, city_avg
FROM incomes
LEFT JOIN country ON country.id IS NOT DISTINCT FROM country_id
LEFT JOIN region ON region.id IS NOT DISTINCT FROM region_id
LEFT JOIN city ON city.id IS NOT DISTINCT FROM city_id
WHERE split = 'test'

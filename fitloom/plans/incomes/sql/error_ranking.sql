-- Test rows in the order of the squared error of their place average.
-- Errors that are equal but for rounding may swap ranks from one engine to another.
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
),
predicted AS (
    SELECT incomes.*, (SELECT avg(income) FROM training) AS by_overall,
        coalesce(country_avg, (SELECT avg(income) FROM training)) AS by_country,
        coalesce(region_avg, country_avg, (SELECT avg(income) FROM training)) AS by_region,
        coalesce(city_avg, region_avg, country_avg, (SELECT avg(income) FROM training)) AS by_city
    FROM incomes
    LEFT JOIN country ON country.id IS NOT DISTINCT FROM country_id
    LEFT JOIN region ON region.id IS NOT DISTINCT FROM region_id
    LEFT JOIN city ON city.id IS NOT DISTINCT FROM city_id
)
SELECT person_id, row_number() OVER (ORDER BY (by_city - income) ^ 2 NULLS LAST, person_id) AS error_rank,
    city_id, income AS income_truth, by_city AS prediction, (by_city - income) ^ 2 AS squared_error
FROM predicted
WHERE split = 'test'

-- Counts and mean incomes of each training row's places in the other folds.
WITH training AS (
    SELECT *, ((person_id % 5 + 5) % 5 + 1)::INT AS fold FROM incomes WHERE split = 'train' AND income IS NOT NULL
),
country AS (
    SELECT country_id AS id, held_out, count(*) AS country_count, avg(income) AS country_avg
    FROM training JOIN range(1, 6) folds(held_out) ON fold <> held_out
    GROUP BY id, held_out
),
region AS (
    SELECT region_id AS id, held_out, count(*) AS region_count, avg(income) AS region_avg
    FROM training JOIN range(1, 6) folds(held_out) ON fold <> held_out
    GROUP BY id, held_out
),
city AS (
    SELECT city_id AS id, held_out, count(*) AS city_count, avg(income) AS city_avg
    FROM training JOIN range(1, 6) folds(held_out) ON fold <> held_out
    GROUP BY id, held_out
)
SELECT person_id, fold, income, country_count, country_avg, region_count, region_avg, city_count, city_avg
FROM training
LEFT JOIN country ON country.id IS NOT DISTINCT FROM country_id AND country.held_out = fold
LEFT JOIN region ON region.id IS NOT DISTINCT FROM region_id AND region.held_out = fold
LEFT JOIN city ON city.id IS NOT DISTINCT FROM city_id AND city.held_out = fold

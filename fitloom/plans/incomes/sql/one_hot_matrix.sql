-- The row and the three indicator columns of every person.
WITH ranked AS (
    SELECT person_id, split,
        dense_rank() OVER (ORDER BY country_id NULLS FIRST) AS country,
        dense_rank() OVER (ORDER BY region_id NULLS FIRST) AS region,
        dense_rank() OVER (ORDER BY city_id NULLS FIRST) AS city
    FROM incomes
)
SELECT person_id, split, row_number() OVER (PARTITION BY split ORDER BY person_id) AS row_index,
    country AS country_column,
    max(country) OVER () + region AS region_column,
    max(country) OVER () + max(region) OVER () + city AS city_column,
    max(country) OVER () + max(region) OVER () + max(city) OVER () AS width
FROM ranked

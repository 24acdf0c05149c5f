-- Test ids and rows that training never saw, per kind of place.
WITH placed AS (
    SELECT *, 'country' AS level, country_id AS level_id FROM incomes
    UNION ALL SELECT *, 'region', region_id FROM incomes
    UNION ALL SELECT *, 'city', city_id FROM incomes
),
per_id AS (
    SELECT level, count(income) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM placed
    GROUP BY level, level_id
)
SELECT level,
    count(*) FILTER (train_rows > 0) AS train_ids,
    count(*) FILTER (test_rows > 0) AS test_ids,
    count(*) FILTER (test_rows > 0 AND train_rows = 0) AS unseen_ids,
    coalesce(sum(test_rows) FILTER (train_rows = 0), 0)::BIGINT AS unseen_rows,
    unseen_rows / nullif(sum(test_rows), 0) AS unseen_share
FROM (VALUES ('country'), ('region'), ('city')) levels(level) LEFT JOIN per_id USING (level)
GROUP BY level

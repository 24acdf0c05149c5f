-- The hit ratio in each tenth of the labelled test leads under the segment score.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code
    FROM leads
),
segments AS (
    SELECT area_code, contact, count(*) FILTER (sale) AS sales, count(*) AS calls
    FROM once
    WHERE split = 'train' AND sale IS NOT NULL
    GROUP BY area_code, contact
),
ranked AS (
    SELECT l.*, coalesce(sales / calls, overall) AS score,
        row_number() OVER (ORDER BY score DESC, lead_id) AS sale_rank
    FROM (SELECT sum(sales) / sum(calls) AS overall FROM segments), once l
    LEFT JOIN segments s ON s.area_code = l.area_code AND s.contact IS NOT DISTINCT FROM l.contact
    WHERE split = 'test' AND sale IS NOT NULL
),
deciles AS (
    SELECT (1 + 10 * (sale_rank - 1) // (SELECT count(*) FROM ranked))::INT AS decile,
        count(*) AS samples, count(*) FILTER (sale) AS sales
    FROM ranked
    GROUP BY 1
)
SELECT decile, samples, sales, sales / samples AS hit_ratio,
    sum(sales) OVER (ORDER BY decile) / nullif(sum(sales) OVER (), 0) AS captured
FROM deciles

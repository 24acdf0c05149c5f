-- The hit ratio per day of change once all updates have arrived.
WITH once AS (
    SELECT DISTINCT * FROM lead_updates
)
SELECT changed_at::DATE AS change_date, count(*) AS updates, count(sale) AS samples,
    count(*) FILTER (sale) AS sales, avg(sale::INT) AS hit_ratio
FROM once
GROUP BY change_date

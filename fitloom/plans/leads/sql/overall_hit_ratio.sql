-- The share of training leads that ended in a sale.
WITH once AS (
    SELECT DISTINCT * FROM leads
)
SELECT count(sale) AS samples, count(*) FILTER (sale) AS sales, count(*) FILTER (sale IS NULL) AS unlabelled,
    avg(sale::INT) AS hit_ratio
FROM once
WHERE split = 'train'

-- Test leads ranked by the training hit ratio of their area code and contact.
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
    WHERE split = 'test'
)
SELECT lead_id, sale_rank, company_name, score, sale FROM ranked

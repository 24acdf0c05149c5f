-- How often each optional feature is missing, and the hit ratio with and without it.
WITH once AS (
    SELECT DISTINCT * FROM leads
),
flags AS (
    SELECT split, sale, 'type_of_business' AS feature, type_of_business IS NULL AS is_missing FROM once
    UNION ALL SELECT split, sale, 'facebook_likes', facebook_likes IS NULL FROM once
    UNION ALL SELECT split, sale, 'twitter_followers', twitter_followers IS NULL FROM once
    UNION ALL SELECT split, sale, 'website', website IS NULL FROM once
)
SELECT split, feature, count(*) AS samples, count(*) FILTER (is_missing) AS missing,
    avg(sale::INT) FILTER (is_missing) AS hit_ratio_missing,
    avg(sale::INT) FILTER (NOT is_missing) AS hit_ratio_present
FROM flags
GROUP BY split, feature

-- The AUC of each numeric feature, from the mid-ranks of the sales.
WITH once AS (
    SELECT DISTINCT *,
        list_position(['general line', 'other', 'manager', 'owner'], contact) AS contact_code
    FROM leads
),
scores AS (
    SELECT split, sale, 'facebook_likes' AS feature, coalesce(facebook_likes, -1) AS score FROM once
    UNION ALL SELECT split, sale, 'twitter_followers', coalesce(twitter_followers, -1) FROM once
    UNION ALL SELECT split, sale, 'contact', coalesce(contact_code, -1) FROM once
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY split, feature ORDER BY score)
        + (count(*) OVER (PARTITION BY split, feature, score) - 1) / 2 AS mid_rank
    FROM scores
    WHERE sale IS NOT NULL
)
SELECT split, feature, count(*) FILTER (sale) AS positives, count(*) FILTER (NOT sale) AS negatives,
    (sum(mid_rank) FILTER (sale) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY split, feature

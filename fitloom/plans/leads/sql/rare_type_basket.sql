-- Business types with the rare and unseen ones pooled.
WITH once AS (
    SELECT DISTINCT * FROM leads
),
types AS (
    SELECT type_of_business AS known_type, count(DISTINCT lead_id) AS samples
    FROM leads
    WHERE split = 'train'
    GROUP BY type_of_business
)
SELECT lead_id, split, type_of_business, coalesce(samples, 0) AS train_samples,
    CASE
        WHEN type_of_business IS NULL AND samples >= 1 THEN 'NA_Val'
        WHEN samples >= 2 THEN type_of_business
        ELSE 'Other_Val'
    END AS type_category
FROM once LEFT JOIN types ON type_of_business IS NOT DISTINCT FROM known_type

-- The dense, null-free features of every lead.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code,
        list_position(['general line', 'other', 'manager', 'owner'], contact) AS contact_code,
        CASE
            WHEN website IS NULL THEN 'none'
            WHEN website LIKE '_%org%' THEN 'org'
            WHEN website LIKE '_%net%' THEN 'net'
            WHEN website LIKE '_%com%' THEN 'com'
            ELSE 'other'
        END AS extension
    FROM leads
),
types AS (
    SELECT type_of_business AS known_type, count(DISTINCT lead_id) AS samples
    FROM leads
    WHERE split = 'train'
    GROUP BY type_of_business
)
SELECT lead_id, split,
    CASE
        WHEN type_of_business IS NULL AND samples >= 1 THEN 'NA_Val'
        WHEN samples >= 2 THEN type_of_business
        ELSE 'Other_Val'
    END AS type_category,
    coalesce(contact_code, -1) AS contact_code, area_code, extension,
    coalesce(facebook_likes, -1) AS facebook_likes, coalesce(twitter_followers, -1) AS twitter_followers,
    once.facebook_likes IS NULL AS likes_missing, once.twitter_followers IS NULL AS followers_missing, sale
FROM once LEFT JOIN types ON type_of_business IS NOT DISTINCT FROM known_type

-- Every update encoded with the maps of the training leads.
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
    FROM lead_updates
),
types AS (
    SELECT type_of_business AS known_type, count(DISTINCT lead_id) AS samples
    FROM leads
    WHERE split = 'train'
    GROUP BY type_of_business
)
SELECT update_id, lead_id, contact_code, area_code, extension,
    CASE
        WHEN type_of_business IS NULL AND samples >= 1 THEN 'NA_Val'
        WHEN samples >= 2 THEN type_of_business
        ELSE 'Other_Val'
    END AS type_category,
    samples IS NULL AS type_unseen,
    area_code NOT IN (SELECT left(phone_number, 3) FROM leads WHERE split = 'train') AS area_unseen
FROM once LEFT JOIN types ON type_of_business IS NOT DISTINCT FROM known_type

-- One 0 or 1 per training area code other than the base code.
WITH once AS (
    SELECT DISTINCT *,
        left(phone_number, 3) AS area_code
    FROM leads
),
known AS (
    SELECT list(DISTINCT area_code ORDER BY area_code) AS codes FROM once WHERE split = 'train'
)
SELECT lead_id, split, area_code,
    [(code = area_code)::INT FOR code IN codes IF code <> if('310' IN codes, '310', codes[1])] AS dummies
FROM once, known

-- Each website's loose and strict extension.
WITH once AS (
    SELECT DISTINCT *,
        CASE
            WHEN website IS NULL THEN 'none'
            WHEN website LIKE '_%org%' THEN 'org'
            WHEN website LIKE '_%net%' THEN 'net'
            WHEN website LIKE '_%com%' THEN 'com'
            ELSE 'other'
        END AS extension
    FROM leads
),
hosts AS (
    SELECT *, string_split_regex(regexp_replace(lower(website), '^[a-z]+://', ''), '[/?#:]')[1] AS host FROM once
)
SELECT lead_id, extension AS loose_extension,
    CASE
        WHEN website IS NULL THEN 'none'
        WHEN right(host, 4) IN ('.com', '.net', '.org') THEN right(host, 3)
        ELSE 'other'
    END AS strict_extension
FROM hosts

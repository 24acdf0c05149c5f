-- The typed fields of the CSV lines without a fault.
WITH split_lines AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS is_well_quoted,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM lead_csv_lines
),
headers AS (
    SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1
),
records AS (
    SELECT *, [nullif(nullif(field, ''), 'NA') FOR field IN fields] AS cells
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no > 1
),
checked AS (
    SELECT *,
        CASE
            WHEN line_text = '' THEN 'blank'
            WHEN NOT is_well_quoted THEN 'quoting'
            WHEN len(cells) <> len(header) THEN 'field_count'
            WHEN try_cast(regexp_extract(cells[1], '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'lead_id'
            WHEN cells[4] IS NOT NULL AND try_cast(regexp_extract(cells[4], '^-?[0-9]+$') AS INT) IS NULL THEN 'count'
            WHEN cells[5] IS NOT NULL AND try_cast(regexp_extract(cells[5], '^-?[0-9]+$') AS INT) IS NULL THEN 'count'
            WHEN cells[9] NOT IN ('TRUE', 'FALSE') THEN 'sale'
        END AS reason
    FROM records
)
SELECT line_id, file_name, cells[1]::BIGINT AS lead_id, cells[2] AS company_name, cells[3] AS type_of_business,
    cells[4]::INT AS facebook_likes, cells[5]::INT AS twitter_followers, cells[6] AS website,
    cells[7] AS phone_number, cells[8] AS contact, cells[9] = 'TRUE' AS sale
FROM checked
WHERE reason IS NULL

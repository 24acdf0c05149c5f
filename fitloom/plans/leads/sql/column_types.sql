-- The narrowest type that fits all values of each column of each CSV file.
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
header_fields AS (
    SELECT file_name, unnest(range(1, len(header) + 1))::INT AS field_no, unnest(header) AS column_name FROM headers
),
entries AS (
    SELECT h.*, line_id, cells[field_no] AS cell, regexp_extract(cell, '^-?[0-9]+$') AS digits
    FROM header_fields h
    LEFT JOIN records r ON r.file_name = h.file_name AND is_well_quoted AND len(cells) = len(header)
)
SELECT file_name, field_no, column_name,
    CASE count(cell)
        WHEN count(*) FILTER (cell IN ('TRUE', 'FALSE')) THEN 'boolean'
        WHEN count(try_cast(digits AS INT)) THEN 'int'
        WHEN count(try_cast(digits AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled, count(line_id) - count(cell) AS missing
FROM entries
GROUP BY file_name, field_no, column_name

-- How often each term occurs in each title.
WITH titles AS (
    SELECT title_id, job_title, CASE WHEN job_category NOT IN ('', 'NA') THEN job_category END AS category
    FROM job_titles
),
uses AS (
    SELECT title_id, category, term, count(*) AS term_count
    FROM (SELECT *, unnest(string_split_regex(lower(job_title), '[ \t\n\v\f\r]+')) AS term FROM titles)
    WHERE length(term) >= 3
    GROUP BY ALL
)
SELECT title_id, term, term_count FROM uses

-- The numbers of each title's terms.
WITH titles AS (
    SELECT title_id, job_title, CASE WHEN job_category NOT IN ('', 'NA') THEN job_category END AS category
    FROM job_titles
),
uses AS (
    SELECT title_id, category, term, count(*) AS term_count
    FROM (SELECT *, unnest(string_split_regex(lower(job_title), '[ \t\n\v\f\r]+')) AS term FROM titles)
    WHERE length(term) >= 3
    GROUP BY ALL
),
vectors AS (
    SELECT title_id, list(term_index ORDER BY term_index) AS term_indexes
    FROM (SELECT title_id, dense_rank() OVER (ORDER BY term)::INT AS term_index FROM uses)
    GROUP BY title_id
)
SELECT title_id, if(category IS NULL, 'test', 'train') AS split, category,
    coalesce(term_indexes, []) AS term_indexes, (SELECT count(DISTINCT term) FROM uses)::INT AS width
FROM titles LEFT JOIN vectors USING (title_id)

-- Priors and smoothed term probabilities per category.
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
categories AS (
    SELECT category, count(*) AS size, count(*) / sum(count(*)) OVER () AS prior
    FROM titles
    WHERE category IS NOT NULL
    GROUP BY category
),
counts AS (
    SELECT c.category, term, size, prior, count(*) FILTER (u.category = c.category) AS holders
    FROM categories c, uses u
    GROUP BY ALL
)
SELECT category, term, size AS category_titles, holders AS term_titles, prior,
    (holders + 1e-9) / (size + 2e-9) AS p_near_zero, (holders + 1) / (size + 2) AS p_one
FROM counts

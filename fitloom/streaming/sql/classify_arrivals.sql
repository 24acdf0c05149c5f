-- The likeliest category of each unlabelled title, over the terms of the labelled ones.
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
    WHERE u.category IS NOT NULL
    GROUP BY ALL
),
scores AS (
    SELECT t.title_id, c.category,
        ln(prior) + sum(ln((if(u.term IS NULL, size - holders, holders) + 1) / (size + 2 * 1))) AS score
    FROM titles t JOIN counts c ON t.category IS NULL
    LEFT JOIN uses u ON u.title_id = t.title_id AND u.term = c.term
    GROUP BY t.title_id, c.category, prior
)
SELECT title_id, min(category) FILTER (behind > -1e-10) AS prediction, 1 / sum(exp(behind)) AS posterior
FROM (SELECT *, score - max(score) OVER (PARTITION BY title_id) AS behind FROM scores)
GROUP BY title_id

-- Posteriors of the unlabelled titles, as products over the whole vocabulary.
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
),
scores AS (
    SELECT t.title_id, c.category,
        ln(prior) + sum(ln((if(u.term IS NULL, size - holders, holders) + 1e-9) / (size + 2 * 1e-9))) AS near_zero,
        ln(prior) + sum(ln((if(u.term IS NULL, size - holders, holders) + 1) / (size + 2 * 1))) AS one
    FROM titles t JOIN counts c ON t.category IS NULL
    LEFT JOIN uses u ON u.title_id = t.title_id AND u.term = c.term
    GROUP BY t.title_id, c.category, prior
),
odds AS (
    SELECT title_id, category,
        exp(near_zero - max(near_zero) OVER title) AS near_zero, exp(one - max(one) OVER title) AS one
    FROM scores
    WINDOW title AS (PARTITION BY title_id)
)
SELECT title_id, category,
    near_zero / sum(near_zero) OVER title AS posterior_near_zero, one / sum(one) OVER title AS posterior_one
FROM odds
WINDOW title AS (PARTITION BY title_id)

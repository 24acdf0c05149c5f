-- True against predicted categories when each fold is predicted from the others.
WITH titles AS (
    SELECT title_id, job_title, CASE WHEN job_category NOT IN ('', 'NA') THEN job_category END AS category
    FROM job_titles
    WHERE category IS NOT NULL
),
uses AS (
    SELECT title_id, category, term, count(*) AS term_count
    FROM (SELECT *, unnest(string_split_regex(lower(job_title), '[ \t\n\v\f\r]+')) AS term FROM titles)
    WHERE length(term) >= 3
    GROUP BY ALL
),
categories AS (
    SELECT held_out, category, count(*) AS size, count(*) / sum(count(*)) OVER (PARTITION BY held_out) AS prior
    FROM titles JOIN range(5) folds(held_out) ON (title_id - held_out) % 5 <> 0
    GROUP BY held_out, category
),
counts AS (
    SELECT held_out, c.category, term, size, prior,
        count(*) FILTER (u.category = c.category AND (title_id - held_out) % 5 <> 0) AS holders
    FROM categories c, uses u
    GROUP BY ALL
),
scores AS (
    SELECT t.title_id, t.category, c.category AS candidate,
        ln(prior) + sum(ln((if(u.term IS NULL, size - holders, holders) + 1) / (size + 2 * 1))) AS score
    FROM titles t JOIN counts c ON (t.title_id % 5 + 5) % 5 = held_out
    LEFT JOIN uses u ON u.title_id = t.title_id AND u.term = c.term
    GROUP BY t.title_id, t.category, c.category, prior
),
predictions AS (
    SELECT title_id, category, min(candidate) FILTER (behind > -1e-10) AS predicted
    FROM (SELECT *, score - max(score) OVER (PARTITION BY title_id) AS behind FROM scores)
    GROUP BY title_id, category
)
SELECT category, predicted, count(*) AS titles, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM predictions
GROUP BY category, predicted

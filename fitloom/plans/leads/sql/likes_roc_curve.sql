-- The ROC point of every distinct number of likes among labelled test leads.
WITH scored AS (
    SELECT DISTINCT lead_id, coalesce(facebook_likes, -1) AS score, sale
    FROM leads
    WHERE split = 'test' AND sale IS NOT NULL
)
SELECT threshold,
    count(*) FILTER (sale AND score >= threshold) AS true_positives,
    count(*) FILTER (NOT sale AND score >= threshold) AS false_positives,
    true_positives / nullif(count(*) FILTER (sale), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT sale), 0) AS fpr
FROM (SELECT DISTINCT score AS threshold FROM scored), scored
GROUP BY threshold

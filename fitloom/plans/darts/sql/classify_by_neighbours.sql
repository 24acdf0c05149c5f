-- The vote on each test throw at the cross-validated best k.
WITH training AS (
    SELECT *, ((row_number() OVER (PARTITION BY competitor ORDER BY throw_id) - 1) % 5 + 1)::INT AS fold
    FROM dart_throws
    WHERE split = 'train' AND x_coord IS NOT NULL AND y_coord IS NOT NULL AND competitor IS NOT NULL
),
test AS (
    SELECT *, 0 AS fold FROM dart_throws WHERE split = 'test' AND x_coord IS NOT NULL AND y_coord IS NOT NULL
),
neighbours AS (
    SELECT q.throw_id, r.throw_id AS neighbour_id, r.competitor AS voter,
        (q.x_coord - r.x_coord) * (q.x_coord - r.x_coord)
            + (q.y_coord - r.y_coord) * (q.y_coord - r.y_coord) AS squared,
        row_number() OVER (PARTITION BY q.throw_id ORDER BY squared, r.throw_id) AS place
    FROM (FROM training UNION ALL FROM test) q JOIN training r ON q.fold <> r.fold
    QUALIFY place <= 30
),
winners AS (
    SELECT throw_id, k::INT AS k, voter AS prediction, count(*)::INT AS votes
    FROM neighbours JOIN range(1, 31) sizes(k) ON place <= k
    GROUP BY throw_id, k, voter
    QUALIFY row_number() OVER (PARTITION BY throw_id, k ORDER BY count(*) DESC, min(place)) = 1
),
per_fold AS (
    SELECT k, fold, count(*) FILTER (prediction = competitor) AS hits, count(*) AS throws
    FROM winners JOIN training USING (throw_id)
    GROUP BY k, fold
),
scores AS (
    SELECT k, sum(hits)::BIGINT AS hits, avg(hits / throws) AS score FROM per_fold GROUP BY k
),
best AS (
    SELECT k FROM scores ORDER BY round(score, 14) DESC, k LIMIT 1
)
SELECT throw_id, competitor, k AS best_k, prediction, votes
FROM test JOIN winners USING (throw_id) JOIN best USING (k)

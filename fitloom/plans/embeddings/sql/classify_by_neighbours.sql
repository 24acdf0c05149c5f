-- The vote of each usable vector's 30 nearest in the other folds.
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point, ((vec_id % 5 + 5) % 5 + 1)::INT AS fold
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
neighbours AS (
    SELECT q.vec_id, r.label AS voter,
        row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.point, r.point), r.vec_id) AS place
    FROM usable q JOIN usable r ON q.fold <> r.fold
    QUALIFY place <= 30
),
winners AS (
    SELECT vec_id, voter AS prediction, count(*) AS votes
    FROM neighbours
    GROUP BY vec_id, voter
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT vec_id, fold, label, prediction, coalesce(votes, 0)::INT AS votes
FROM usable LEFT JOIN winners USING (vec_id)

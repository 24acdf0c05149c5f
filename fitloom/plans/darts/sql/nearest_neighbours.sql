-- The 30 nearest training throws of every test throw.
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
    FROM test q JOIN training r ON q.fold <> r.fold
    QUALIFY place <= 30
)
SELECT throw_id, place::INT AS neighbour_rank, neighbour_id, voter AS competitor, sqrt(squared) AS distance
FROM neighbours

-- The distinct points of five scatter plots, by species.
WITH training AS (
    SELECT * REPLACE (CASE WHEN species IN ('setosa', 'versicolor', 'virginica') THEN species END AS species)
    FROM flowers
    WHERE split = 'train'
),
measured AS (
    UNPIVOT training ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE size
)
SELECT x.feature AS x_feature, y.feature AS y_feature, x.species, x.size AS x_value, y.size AS y_value,
    count(*) AS samples
FROM measured x JOIN measured y ON x.flower_id = y.flower_id AND x.feature <> y.feature
WHERE x.feature = 'sepal_length' OR y.feature = 'petal_width'
GROUP BY ALL

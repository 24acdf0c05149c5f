-- Training flowers per species, with shares.
WITH training AS (
    SELECT * REPLACE (CASE WHEN species IN ('setosa', 'versicolor', 'virginica') THEN species END AS species)
    FROM flowers
    WHERE split = 'train'
)
SELECT species, count(*) AS samples, count(*) / (SELECT count(*) FROM training) AS share
FROM training
GROUP BY species

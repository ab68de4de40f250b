-- Distinct rentals per copy, zero included.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
)
SELECT n.idnosnik, n.idfilm, count(i.idwypo) AS rentals
FROM etlnosniki n LEFT JOIN items i ON i.idnosnik = n.idnosnik
GROUP BY n.idnosnik, n.idfilm

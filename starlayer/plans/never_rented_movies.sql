-- Films none of whose copies was rented, with their copies.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
),
rented AS (SELECT DISTINCT n.idfilm FROM items i JOIN etlnosniki n ON n.idnosnik = i.idnosnik WHERE n.idfilm IS NOT NULL)
SELECT f.idfilm, (SELECT count(*) FROM etlnosniki n WHERE n.idfilm = f.idfilm) AS copies
FROM (SELECT DISTINCT idfilm FROM etlfilmy) f
WHERE f.idfilm NOT IN (SELECT idfilm FROM rented)

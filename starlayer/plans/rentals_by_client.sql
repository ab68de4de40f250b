-- Rentals and items per client id named by any delivery.
WITH all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
rental_clients AS (SELECT DISTINCT idwypo, idklient FROM etlwypo WHERE idklient IS NOT NULL)
SELECT rc.idklient AS client_id, count(DISTINCT rc.idwypo) AS rentals, count(i.idnosnik) AS items
FROM rental_clients rc LEFT JOIN all_items i ON i.idwypo = rc.idwypo
GROUP BY 1

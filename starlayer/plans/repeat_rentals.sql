-- Clients who rented the same film in two or more rentals.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
rental_films AS (
    SELECT DISTINCT i.idwypo, n.idfilm FROM all_items i JOIN etlnosniki n ON n.idnosnik = i.idnosnik
    WHERE n.idfilm IS NOT NULL
)
SELECT c.idklient AS client_id, rf.idfilm AS film_id, count(*) AS rentals
FROM rental_films rf JOIN current_rows c ON c.idwypo = rf.idwypo
WHERE c.idklient IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2

-- Rented items per production country.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
),
film_items AS (
    SELECT n.idfilm, count(*) AS items FROM items i JOIN etlnosniki n ON i.idnosnik = n.idnosnik
    WHERE n.idfilm IS NOT NULL GROUP BY 1
)
SELECT k.idkraj AS country_id, translate(k.krajprod, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS production_country, sum(fi.items) AS items
FROM (SELECT DISTINCT idfilm, idkraj FROM etlfil_kra WHERE idkraj IS NOT NULL) fk
JOIN film_items fi ON fk.idfilm = fi.idfilm
JOIN etlkraje k ON k.idkraj = fk.idkraj
GROUP BY 1, 2

-- Rented items per director of the rented film.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
),
film_items AS (
    SELECT n.idfilm, count(*) AS items FROM items i JOIN etlnosniki n ON i.idnosnik = n.idnosnik
    WHERE n.idfilm IS NOT NULL GROUP BY 1
)
SELECT d.idrezyser AS director_id, translate(d.nazwisko, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS surname, translate(d.imie, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS first_name,
       sum(fi.items) AS items
FROM (SELECT DISTINCT idfilm, idrezyser FROM etlfilmy WHERE idrezyser IS NOT NULL) fd
JOIN film_items fi ON fd.idfilm = fi.idfilm
JOIN etlrezyserzy d ON d.idrezyser = fd.idrezyser
GROUP BY 1, 2, 3

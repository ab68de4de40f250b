-- Rented items per genre, an item once per distinct genre of its film.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
),
film_items AS (
    SELECT n.idfilm, count(*) AS items FROM items i JOIN etlnosniki n ON i.idnosnik = n.idnosnik
    WHERE n.idfilm IS NOT NULL GROUP BY 1
)
SELECT g.idrodzaj AS genre_id, translate(g.rodzajfil, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS film_genre, sum(fi.items) AS items
FROM (SELECT DISTINCT idfilm, idrodzaj FROM etlfil_rodz) fg
JOIN film_items fi ON fg.idfilm = fi.idfilm
JOIN etlrodzaje g ON g.idrodzaj = fg.idrodzaj
GROUP BY 1, 2

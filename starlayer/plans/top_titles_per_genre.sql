-- The ten most rented titles within each genre.
WITH items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos
    WHERE idnosnik IS NOT NULL AND idwypo IN (SELECT idwypo FROM etlwypo)
),
film_items AS (
    SELECT n.idfilm, count(*) AS items FROM items i JOIN etlnosniki n ON i.idnosnik = n.idnosnik
    WHERE n.idfilm IS NOT NULL GROUP BY 1
),
film_titles AS (SELECT DISTINCT idfilm, translate(tytul, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS title FROM etlfilmy),
counts AS (
    SELECT fg.idrodzaj, t.title, sum(fi.items) AS items
    FROM (SELECT DISTINCT fg.idfilm, fg.idrodzaj, t.title
          FROM etlfil_rodz fg JOIN film_titles t ON t.idfilm = fg.idfilm
          WHERE fg.idrodzaj IN (SELECT idrodzaj FROM etlrodzaje)) fg
    JOIN film_items fi ON fi.idfilm = fg.idfilm
    JOIN film_titles t ON t.idfilm = fg.idfilm AND t.title = fg.title
    GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY idrodzaj ORDER BY items DESC, title) AS rank FROM counts)
SELECT r.idrodzaj AS genre_id, translate(g.rodzajfil, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS film_genre, CAST(r.rank AS INTEGER) AS rank, r.title, r.items
FROM ranked r JOIN etlrodzaje g ON g.idrodzaj = r.idrodzaj
WHERE r.rank <= 10

-- Film titles ranked by star rows, largest first, ties by title.
-- A rolled-up value is string_agg(DISTINCT v ORDER BY v) with brackets deleted.
WITH items AS (
    SELECT DISTINCT CAST(idwypo AS VARCHAR) AS rental_id, CAST(idnosnik AS VARCHAR) AS carrier_id
    FROM etlwypo_nos
),
rental_clients AS (
    SELECT CAST(idwypo AS VARCHAR) AS rental_id,
           translate(coalesce(string_agg(DISTINCT CAST(idklient AS VARCHAR), ', '
                                         ORDER BY CAST(idklient AS VARCHAR)), ''), '[]', '') AS client_text
    FROM etlwypo
    GROUP BY 1
),
fact AS (
    SELECT i.carrier_id, r.client_text FROM items i JOIN rental_clients r ON i.rental_id = r.rental_id
),
customers AS (SELECT CAST(idklient AS VARCHAR) AS client_id FROM etlkli),
copies AS (
    SELECT DISTINCT CAST(idnosnik AS VARCHAR) AS carrier_id, CAST(idfilm AS VARCHAR) AS movie_id,
           translate(nullif(status, ''), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS status
    FROM etlnosniki
),
film_titles AS (
    SELECT CAST(idfilm AS VARCHAR) AS movie_id,
           translate(coalesce(string_agg(DISTINCT translate(nullif(tytul, ''), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ'), ', '
                                         ORDER BY translate(nullif(tytul, ''), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ')), ''),
                     '[]', '') AS title
    FROM etlfilmy
    GROUP BY 1
),
movies AS (
    SELECT c.carrier_id, coalesce(t.title, '') AS movies_title
    FROM copies c LEFT JOIN film_titles t ON c.movie_id = t.movie_id
)
SELECT movies_title, rentals, CAST(row_number() OVER (ORDER BY rentals DESC, movies_title) AS INTEGER) AS rank
FROM (
SELECT m.movies_title, count(*) AS rentals
FROM fact f
JOIN customers c ON f.client_text = c.client_id
JOIN movies m ON f.carrier_id = m.carrier_id
GROUP BY 1
)

-- Mean days out per title over returned rentals with valid dates.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
film_titles AS (SELECT DISTINCT idfilm, translate(tytul, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS title FROM etlfilmy),
valid AS (
    SELECT idwypo, (CASE WHEN regexp_full_match(dataz, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataz, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataz, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataz, '%d.%m.%Y') AS DATE) END) - (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) AS days FROM current_rows
    WHERE (CASE WHEN regexp_full_match(dataz, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataz, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataz, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataz, '%d.%m.%Y') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(dataz, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataz, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataz, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataz, '%d.%m.%Y') AS DATE) END) >= (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END)
),
rental_titles AS (
    SELECT DISTINCT i.idwypo, t.title
    FROM all_items i JOIN etlnosniki n ON i.idnosnik = n.idnosnik JOIN film_titles t ON t.idfilm = n.idfilm
)
SELECT rt.title, count(*) AS rentals, avg(v.days) AS avg_days
FROM rental_titles rt JOIN valid v ON v.idwypo = rt.idwypo
GROUP BY 1

-- The five most rented titles in each month.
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
dated AS (SELECT idwypo, strftime((CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END), '%Y-%m') AS month FROM current_rows WHERE (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) IS NOT NULL),
month_films AS (
    SELECT d.month, n.idfilm, count(*) AS n
    FROM all_items i JOIN dated d ON d.idwypo = i.idwypo JOIN etlnosniki n ON n.idnosnik = i.idnosnik
    WHERE n.idfilm IS NOT NULL GROUP BY 1, 2
),
counts AS (SELECT mf.month, t.title, sum(mf.n) AS items FROM month_films mf JOIN film_titles t ON t.idfilm = mf.idfilm GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY items DESC, title) AS rank FROM counts)
SELECT month, CAST(rank AS INTEGER) AS rank, title, items FROM ranked WHERE rank <= 5

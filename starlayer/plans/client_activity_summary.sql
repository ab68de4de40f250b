-- Per client of current rows: rentals, items, dates and amount.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
per_rental AS (SELECT idwypo, count(*) AS n FROM all_items GROUP BY 1)
SELECT c.idklient AS client_id, count(*) AS rentals, coalesce(sum(p.n), 0) AS items,
       min((CASE WHEN regexp_full_match(c.dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(c.dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(c.dataw, '%d.%m.%Y') AS DATE) END)) AS first_rental, max((CASE WHEN regexp_full_match(c.dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(c.dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(c.dataw, '%d.%m.%Y') AS DATE) END)) AS last_rental,
       CAST(coalesce(sum((CASE WHEN regexp_full_match(c.kwota, '-?[0-9]+[.,][0-9]{2}') THEN CAST(replace(c.kwota, ',', '.') AS DECIMAL(18,2)) END)), 0) AS DECIMAL(18,2)) AS amount
FROM current_rows c LEFT JOIN per_rental p ON p.idwypo = c.idwypo
WHERE c.idklient IS NOT NULL
GROUP BY 1

-- Rentals and items per month of the current rental date.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
dated AS (SELECT idwypo, strftime((CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END), '%Y-%m') AS month FROM current_rows WHERE (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) IS NOT NULL)
SELECT d.month, count(DISTINCT d.idwypo) AS rentals, count(i.idnosnik) AS items
FROM dated d LEFT JOIN all_items i ON i.idwypo = d.idwypo
GROUP BY 1

-- Revenue per month from each rental's current amount.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
)
SELECT strftime((CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END), '%Y-%m') AS month, count(*) AS rentals,
       CAST(coalesce(sum((CASE WHEN regexp_full_match(kwota, '-?[0-9]+[.,][0-9]{2}') THEN CAST(replace(kwota, ',', '.') AS DECIMAL(18,2)) END)), 0) AS DECIMAL(18,2)) AS revenue
FROM current_rows WHERE (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) IS NOT NULL
GROUP BY 1

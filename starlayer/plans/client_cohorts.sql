-- Active clients per cohort month and months since.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
active AS (
    SELECT DISTINCT idklient, date_trunc('month', (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END)) AS m FROM current_rows
    WHERE idklient IS NOT NULL AND (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) IS NOT NULL
),
cohorts AS (SELECT idklient, min(m) AS c FROM active GROUP BY 1)
SELECT strftime(c.c, '%Y-%m') AS cohort,
       CAST((year(a.m) - year(c.c)) * 12 + month(a.m) - month(c.c) AS INTEGER) AS months_since,
       count(*) AS clients
FROM active a JOIN cohorts c ON c.idklient = a.idklient
GROUP BY 1, 2

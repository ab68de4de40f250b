-- Rentals bucketed by days from rental date to first landing.
WITH first_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time, file_name) AS rn FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
delays AS (SELECT CAST(timezone('UTC', file_time) AS DATE) - (CASE WHEN regexp_full_match(dataw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dataw, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(dataw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(dataw, '%d.%m.%Y') AS DATE) END) AS delay FROM first_rows)
SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= 0 THEN '0' WHEN delay = 1 THEN '1'
            WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rentals
FROM delays GROUP BY 1

-- Per branch of the delivery file names: rows, files, current rentals.
WITH rows_b AS (
    SELECT *, CASE WHEN regexp_matches(file_name, '_[^_]*\.csv$') THEN regexp_extract(file_name, '_([^_]*)\.csv$', 1) END AS branch
    FROM etlwypo
),
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM rows_b WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
held AS (SELECT branch, count(*) AS rentals FROM current_rows GROUP BY 1),
delivered AS (SELECT branch, count(*) AS rows, count(DISTINCT file_name) AS files FROM rows_b GROUP BY 1)
SELECT d.branch, d.rows, d.files, coalesce(h.rentals, 0) AS rentals
FROM delivered d LEFT JOIN held h ON h.branch IS NOT DISTINCT FROM d.branch

-- Rentals whose latest delivery has no return date.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
)
SELECT idwypo, idklient, dataw, file_name FROM current_rows WHERE dataz IS NULL

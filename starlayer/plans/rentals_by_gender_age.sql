-- Rented items by client gender and ten-year age band.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
items AS (SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL),
bands AS (
    SELECT DISTINCT idklient,
           CASE WHEN upper(trim(plec)) IN ('K', 'M') THEN upper(trim(plec)) ELSE 'unknown' END AS gender,
           CASE WHEN regexp_full_match(trim(wiek), '[0-9]+')
                THEN CAST(CAST(trim(wiek) AS BIGINT) // 10 * 10 AS VARCHAR) || '-' || CAST(CAST(trim(wiek) AS BIGINT) // 10 * 10 + 9 AS VARCHAR)
                ELSE 'unknown' END AS age_band
    FROM etlkli
)
SELECT b.gender, b.age_band, count(*) AS items
FROM items i JOIN current_rows c ON c.idwypo = i.idwypo JOIN bands b ON b.idklient = c.idklient
GROUP BY 1, 2

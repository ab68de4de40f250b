-- Rentals whose declared carrier count differs from the listed carriers.
WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC, file_name DESC) AS rn
        FROM etlwypo WHERE idwypo IS NOT NULL)
    WHERE rn = 1
),
all_items AS (
    SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL
),
actual AS (SELECT idwypo, count(*) AS n FROM all_items GROUP BY 1),
declared AS (
    SELECT idwypo, CASE WHEN regexp_full_match(trim(ile_nosnikow), '[0-9]+') THEN TRY_CAST(trim(ile_nosnikow) AS INTEGER) END AS declared
    FROM current_rows
)
SELECT d.idwypo, d.declared, coalesce(a.n, 0) AS actual
FROM declared d LEFT JOIN actual a ON a.idwypo = d.idwypo
WHERE d.declared IS NULL OR d.declared <> coalesce(a.n, 0)

-- Item pairs pointing to no rental, a NULL carrier or no carrier.
SELECT idwypo, idnosnik,
       CASE WHEN idwypo NOT IN (SELECT idwypo FROM etlwypo) THEN 'no_rental'
            WHEN idnosnik IS NULL THEN 'null_carrier'
            WHEN idnosnik NOT IN (SELECT idnosnik FROM etlnosniki) THEN 'no_carrier' END AS reason,
       count(*) AS lines
FROM etlwypo_nos
GROUP BY idwypo, idnosnik
HAVING reason IS NOT NULL

-- Child rows with NULL or dangling keys per declared relationship.
SELECT 'etlfilmy.idrezyser' AS child, 'etlrezyserzy.idrezyser' AS parent, count(*) AS rows, count(*) - count(idrezyser) AS null_keys, count(*) FILTER (WHERE idrezyser IS NOT NULL AND idrezyser NOT IN (SELECT idrezyser FROM etlrezyserzy WHERE idrezyser IS NOT NULL)) AS orphan_rows FROM etlfilmy
UNION ALL
SELECT 'etlfil_kra.idfilm' AS child, 'etlfilmy.idfilm' AS parent, count(*) AS rows, count(*) - count(idfilm) AS null_keys, count(*) FILTER (WHERE idfilm IS NOT NULL AND idfilm NOT IN (SELECT idfilm FROM etlfilmy WHERE idfilm IS NOT NULL)) AS orphan_rows FROM etlfil_kra
UNION ALL
SELECT 'etlfil_kra.idkraj' AS child, 'etlkraje.idkraj' AS parent, count(*) AS rows, count(*) - count(idkraj) AS null_keys, count(*) FILTER (WHERE idkraj IS NOT NULL AND idkraj NOT IN (SELECT idkraj FROM etlkraje WHERE idkraj IS NOT NULL)) AS orphan_rows FROM etlfil_kra
UNION ALL
SELECT 'etlfil_rodz.idfilm' AS child, 'etlfilmy.idfilm' AS parent, count(*) AS rows, count(*) - count(idfilm) AS null_keys, count(*) FILTER (WHERE idfilm IS NOT NULL AND idfilm NOT IN (SELECT idfilm FROM etlfilmy WHERE idfilm IS NOT NULL)) AS orphan_rows FROM etlfil_rodz
UNION ALL
SELECT 'etlfil_rodz.idrodzaj' AS child, 'etlrodzaje.idrodzaj' AS parent, count(*) AS rows, count(*) - count(idrodzaj) AS null_keys, count(*) FILTER (WHERE idrodzaj IS NOT NULL AND idrodzaj NOT IN (SELECT idrodzaj FROM etlrodzaje WHERE idrodzaj IS NOT NULL)) AS orphan_rows FROM etlfil_rodz
UNION ALL
SELECT 'etlnosniki.idfilm' AS child, 'etlfilmy.idfilm' AS parent, count(*) AS rows, count(*) - count(idfilm) AS null_keys, count(*) FILTER (WHERE idfilm IS NOT NULL AND idfilm NOT IN (SELECT idfilm FROM etlfilmy WHERE idfilm IS NOT NULL)) AS orphan_rows FROM etlnosniki
UNION ALL
SELECT 'etlwypo.idklient' AS child, 'etlkli.idklient' AS parent, count(*) AS rows, count(*) - count(idklient) AS null_keys, count(*) FILTER (WHERE idklient IS NOT NULL AND idklient NOT IN (SELECT idklient FROM etlkli WHERE idklient IS NOT NULL)) AS orphan_rows FROM etlwypo
UNION ALL
SELECT 'etlwypo_nos.idwypo' AS child, 'etlwypo.idwypo' AS parent, count(*) AS rows, count(*) - count(idwypo) AS null_keys, count(*) FILTER (WHERE idwypo IS NOT NULL AND idwypo NOT IN (SELECT idwypo FROM etlwypo WHERE idwypo IS NOT NULL)) AS orphan_rows FROM etlwypo_nos
UNION ALL
SELECT 'etlwypo_nos.idnosnik' AS child, 'etlnosniki.idnosnik' AS parent, count(*) AS rows, count(*) - count(idnosnik) AS null_keys, count(*) FILTER (WHERE idnosnik IS NOT NULL AND idnosnik NOT IN (SELECT idnosnik FROM etlnosniki WHERE idnosnik IS NOT NULL)) AS orphan_rows FROM etlwypo_nos

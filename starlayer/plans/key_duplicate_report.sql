-- How far each source table's first column is from being a key.
SELECT 'etlfilmy' AS table_name, 'idfilm' AS key_column, (SELECT count(*) FROM etlfilmy) AS rows, (SELECT count(DISTINCT idfilm) FROM etlfilmy) AS distinct_keys, (SELECT count(*) FROM (SELECT idfilm FROM etlfilmy WHERE idfilm IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlfilmy) - (SELECT count(*) FROM (SELECT DISTINCT idfilm, tytul, idrezyser, cena, kolor, czas_trwania, opis FROM etlfilmy)) AS duplicate_rows
UNION ALL
SELECT 'etlfil_kra' AS table_name, 'idfilm' AS key_column, (SELECT count(*) FROM etlfil_kra) AS rows, (SELECT count(DISTINCT idfilm) FROM etlfil_kra) AS distinct_keys, (SELECT count(*) FROM (SELECT idfilm FROM etlfil_kra WHERE idfilm IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlfil_kra) - (SELECT count(*) FROM (SELECT DISTINCT idfilm, idkraj FROM etlfil_kra)) AS duplicate_rows
UNION ALL
SELECT 'etlfil_rodz' AS table_name, 'idfilm' AS key_column, (SELECT count(*) FROM etlfil_rodz) AS rows, (SELECT count(DISTINCT idfilm) FROM etlfil_rodz) AS distinct_keys, (SELECT count(*) FROM (SELECT idfilm FROM etlfil_rodz WHERE idfilm IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlfil_rodz) - (SELECT count(*) FROM (SELECT DISTINCT idfilm, idrodzaj FROM etlfil_rodz)) AS duplicate_rows
UNION ALL
SELECT 'etlkli' AS table_name, 'idklient' AS key_column, (SELECT count(*) FROM etlkli) AS rows, (SELECT count(DISTINCT idklient) FROM etlkli) AS distinct_keys, (SELECT count(*) FROM (SELECT idklient FROM etlkli WHERE idklient IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlkli) - (SELECT count(*) FROM (SELECT DISTINCT idklient, nazwisko, imie, wiek, adres, telefon, plec FROM etlkli)) AS duplicate_rows
UNION ALL
SELECT 'etlkraje' AS table_name, 'idkraj' AS key_column, (SELECT count(*) FROM etlkraje) AS rows, (SELECT count(DISTINCT idkraj) FROM etlkraje) AS distinct_keys, (SELECT count(*) FROM (SELECT idkraj FROM etlkraje WHERE idkraj IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlkraje) - (SELECT count(*) FROM (SELECT DISTINCT idkraj, krajprod FROM etlkraje)) AS duplicate_rows
UNION ALL
SELECT 'etlnosniki' AS table_name, 'idnosnik' AS key_column, (SELECT count(*) FROM etlnosniki) AS rows, (SELECT count(DISTINCT idnosnik) FROM etlnosniki) AS distinct_keys, (SELECT count(*) FROM (SELECT idnosnik FROM etlnosniki WHERE idnosnik IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlnosniki) - (SELECT count(*) FROM (SELECT DISTINCT idnosnik, idfilm, status FROM etlnosniki)) AS duplicate_rows
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'idrezyser' AS key_column, (SELECT count(*) FROM etlrezyserzy) AS rows, (SELECT count(DISTINCT idrezyser) FROM etlrezyserzy) AS distinct_keys, (SELECT count(*) FROM (SELECT idrezyser FROM etlrezyserzy WHERE idrezyser IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlrezyserzy) - (SELECT count(*) FROM (SELECT DISTINCT idrezyser, nazwisko, imie FROM etlrezyserzy)) AS duplicate_rows
UNION ALL
SELECT 'etlrodzaje' AS table_name, 'idrodzaj' AS key_column, (SELECT count(*) FROM etlrodzaje) AS rows, (SELECT count(DISTINCT idrodzaj) FROM etlrodzaje) AS distinct_keys, (SELECT count(*) FROM (SELECT idrodzaj FROM etlrodzaje WHERE idrodzaj IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlrodzaje) - (SELECT count(*) FROM (SELECT DISTINCT idrodzaj, rodzajfil FROM etlrodzaje)) AS duplicate_rows
UNION ALL
SELECT 'etlwypo' AS table_name, 'idwypo' AS key_column, (SELECT count(*) FROM etlwypo) AS rows, (SELECT count(DISTINCT idwypo) FROM etlwypo) AS distinct_keys, (SELECT count(*) FROM (SELECT idwypo FROM etlwypo WHERE idwypo IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlwypo) - (SELECT count(*) FROM (SELECT DISTINCT idwypo, idklient, dataw, dataz, ile_nosnikow, kwota, file_name, file_time FROM etlwypo)) AS duplicate_rows
UNION ALL
SELECT 'etlwypo_nos' AS table_name, 'idwypo' AS key_column, (SELECT count(*) FROM etlwypo_nos) AS rows, (SELECT count(DISTINCT idwypo) FROM etlwypo_nos) AS distinct_keys, (SELECT count(*) FROM (SELECT idwypo FROM etlwypo_nos WHERE idwypo IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, (SELECT count(*) FROM etlwypo_nos) - (SELECT count(*) FROM (SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos)) AS duplicate_rows

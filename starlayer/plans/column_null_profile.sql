-- Exact profile of every column of every source table.
SELECT 'etlfilmy' AS table_name, 'idfilm' AS column_name, count(*) AS rows, count(*) - count(idfilm) AS nulls, 0 AS blanks, count(DISTINCT idfilm) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'tytul' AS column_name, count(*) AS rows, count(*) - count(tytul) AS nulls, count(*) FILTER (WHERE regexp_full_match(tytul, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT tytul) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'idrezyser' AS column_name, count(*) AS rows, count(*) - count(idrezyser) AS nulls, 0 AS blanks, count(DISTINCT idrezyser) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'cena' AS column_name, count(*) AS rows, count(*) - count(cena) AS nulls, count(*) FILTER (WHERE regexp_full_match(cena, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT cena) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'kolor' AS column_name, count(*) AS rows, count(*) - count(kolor) AS nulls, count(*) FILTER (WHERE regexp_full_match(kolor, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT kolor) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'czas_trwania' AS column_name, count(*) AS rows, count(*) - count(czas_trwania) AS nulls, count(*) FILTER (WHERE regexp_full_match(czas_trwania, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT czas_trwania) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'opis' AS column_name, count(*) AS rows, count(*) - count(opis) AS nulls, count(*) FILTER (WHERE regexp_full_match(opis, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT opis) AS distinct_values FROM etlfilmy
UNION ALL
SELECT 'etlfil_kra' AS table_name, 'idfilm' AS column_name, count(*) AS rows, count(*) - count(idfilm) AS nulls, 0 AS blanks, count(DISTINCT idfilm) AS distinct_values FROM etlfil_kra
UNION ALL
SELECT 'etlfil_kra' AS table_name, 'idkraj' AS column_name, count(*) AS rows, count(*) - count(idkraj) AS nulls, 0 AS blanks, count(DISTINCT idkraj) AS distinct_values FROM etlfil_kra
UNION ALL
SELECT 'etlfil_rodz' AS table_name, 'idfilm' AS column_name, count(*) AS rows, count(*) - count(idfilm) AS nulls, 0 AS blanks, count(DISTINCT idfilm) AS distinct_values FROM etlfil_rodz
UNION ALL
SELECT 'etlfil_rodz' AS table_name, 'idrodzaj' AS column_name, count(*) AS rows, count(*) - count(idrodzaj) AS nulls, 0 AS blanks, count(DISTINCT idrodzaj) AS distinct_values FROM etlfil_rodz
UNION ALL
SELECT 'etlkli' AS table_name, 'idklient' AS column_name, count(*) AS rows, count(*) - count(idklient) AS nulls, 0 AS blanks, count(DISTINCT idklient) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'nazwisko' AS column_name, count(*) AS rows, count(*) - count(nazwisko) AS nulls, count(*) FILTER (WHERE regexp_full_match(nazwisko, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT nazwisko) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'imie' AS column_name, count(*) AS rows, count(*) - count(imie) AS nulls, count(*) FILTER (WHERE regexp_full_match(imie, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT imie) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'wiek' AS column_name, count(*) AS rows, count(*) - count(wiek) AS nulls, count(*) FILTER (WHERE regexp_full_match(wiek, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT wiek) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'adres' AS column_name, count(*) AS rows, count(*) - count(adres) AS nulls, count(*) FILTER (WHERE regexp_full_match(adres, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT adres) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'telefon' AS column_name, count(*) AS rows, count(*) - count(telefon) AS nulls, count(*) FILTER (WHERE regexp_full_match(telefon, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT telefon) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'plec' AS column_name, count(*) AS rows, count(*) - count(plec) AS nulls, count(*) FILTER (WHERE regexp_full_match(plec, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT plec) AS distinct_values FROM etlkli
UNION ALL
SELECT 'etlkraje' AS table_name, 'idkraj' AS column_name, count(*) AS rows, count(*) - count(idkraj) AS nulls, 0 AS blanks, count(DISTINCT idkraj) AS distinct_values FROM etlkraje
UNION ALL
SELECT 'etlkraje' AS table_name, 'krajprod' AS column_name, count(*) AS rows, count(*) - count(krajprod) AS nulls, count(*) FILTER (WHERE regexp_full_match(krajprod, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT krajprod) AS distinct_values FROM etlkraje
UNION ALL
SELECT 'etlnosniki' AS table_name, 'idnosnik' AS column_name, count(*) AS rows, count(*) - count(idnosnik) AS nulls, 0 AS blanks, count(DISTINCT idnosnik) AS distinct_values FROM etlnosniki
UNION ALL
SELECT 'etlnosniki' AS table_name, 'idfilm' AS column_name, count(*) AS rows, count(*) - count(idfilm) AS nulls, 0 AS blanks, count(DISTINCT idfilm) AS distinct_values FROM etlnosniki
UNION ALL
SELECT 'etlnosniki' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(*) FILTER (WHERE regexp_full_match(status, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT status) AS distinct_values FROM etlnosniki
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'idrezyser' AS column_name, count(*) AS rows, count(*) - count(idrezyser) AS nulls, 0 AS blanks, count(DISTINCT idrezyser) AS distinct_values FROM etlrezyserzy
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'nazwisko' AS column_name, count(*) AS rows, count(*) - count(nazwisko) AS nulls, count(*) FILTER (WHERE regexp_full_match(nazwisko, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT nazwisko) AS distinct_values FROM etlrezyserzy
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'imie' AS column_name, count(*) AS rows, count(*) - count(imie) AS nulls, count(*) FILTER (WHERE regexp_full_match(imie, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT imie) AS distinct_values FROM etlrezyserzy
UNION ALL
SELECT 'etlrodzaje' AS table_name, 'idrodzaj' AS column_name, count(*) AS rows, count(*) - count(idrodzaj) AS nulls, 0 AS blanks, count(DISTINCT idrodzaj) AS distinct_values FROM etlrodzaje
UNION ALL
SELECT 'etlrodzaje' AS table_name, 'rodzajfil' AS column_name, count(*) AS rows, count(*) - count(rodzajfil) AS nulls, count(*) FILTER (WHERE regexp_full_match(rodzajfil, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT rodzajfil) AS distinct_values FROM etlrodzaje
UNION ALL
SELECT 'etlwypo' AS table_name, 'idwypo' AS column_name, count(*) AS rows, count(*) - count(idwypo) AS nulls, 0 AS blanks, count(DISTINCT idwypo) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'idklient' AS column_name, count(*) AS rows, count(*) - count(idklient) AS nulls, 0 AS blanks, count(DISTINCT idklient) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'dataw' AS column_name, count(*) AS rows, count(*) - count(dataw) AS nulls, count(*) FILTER (WHERE regexp_full_match(dataw, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT dataw) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'dataz' AS column_name, count(*) AS rows, count(*) - count(dataz) AS nulls, count(*) FILTER (WHERE regexp_full_match(dataz, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT dataz) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'ile_nosnikow' AS column_name, count(*) AS rows, count(*) - count(ile_nosnikow) AS nulls, count(*) FILTER (WHERE regexp_full_match(ile_nosnikow, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT ile_nosnikow) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'kwota' AS column_name, count(*) AS rows, count(*) - count(kwota) AS nulls, count(*) FILTER (WHERE regexp_full_match(kwota, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT kwota) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'file_name' AS column_name, count(*) AS rows, count(*) - count(file_name) AS nulls, count(*) FILTER (WHERE regexp_full_match(file_name, '[ \t\n\x0B\f\r]*')) AS blanks, count(DISTINCT file_name) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'file_time' AS column_name, count(*) AS rows, count(*) - count(file_time) AS nulls, 0 AS blanks, count(DISTINCT file_time) AS distinct_values FROM etlwypo
UNION ALL
SELECT 'etlwypo_nos' AS table_name, 'idwypo' AS column_name, count(*) AS rows, count(*) - count(idwypo) AS nulls, 0 AS blanks, count(DISTINCT idwypo) AS distinct_values FROM etlwypo_nos
UNION ALL
SELECT 'etlwypo_nos' AS table_name, 'idnosnik' AS column_name, count(*) AS rows, count(*) - count(idnosnik) AS nulls, 0 AS blanks, count(DISTINCT idnosnik) AS distinct_values FROM etlwypo_nos

-- Per text column, values carrying characters that conforming acts on.
SELECT 'etlfilmy' AS table_name, 'tytul' AS column_name, count(tytul) AS "values", count(*) FILTER (WHERE regexp_matches(tytul, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(tytul, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(tytul, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(tytul, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(tytul, ',')) AS commas FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'cena' AS column_name, count(cena) AS "values", count(*) FILTER (WHERE regexp_matches(cena, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(cena, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(cena, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(cena, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(cena, ',')) AS commas FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'kolor' AS column_name, count(kolor) AS "values", count(*) FILTER (WHERE regexp_matches(kolor, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(kolor, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(kolor, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(kolor, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(kolor, ',')) AS commas FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'czas_trwania' AS column_name, count(czas_trwania) AS "values", count(*) FILTER (WHERE regexp_matches(czas_trwania, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(czas_trwania, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(czas_trwania, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(czas_trwania, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(czas_trwania, ',')) AS commas FROM etlfilmy
UNION ALL
SELECT 'etlfilmy' AS table_name, 'opis' AS column_name, count(opis) AS "values", count(*) FILTER (WHERE regexp_matches(opis, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(opis, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(opis, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(opis, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(opis, ',')) AS commas FROM etlfilmy
UNION ALL
SELECT 'etlkli' AS table_name, 'nazwisko' AS column_name, count(nazwisko) AS "values", count(*) FILTER (WHERE regexp_matches(nazwisko, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(nazwisko, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(nazwisko, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(nazwisko, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(nazwisko, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'imie' AS column_name, count(imie) AS "values", count(*) FILTER (WHERE regexp_matches(imie, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(imie, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(imie, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(imie, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(imie, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'wiek' AS column_name, count(wiek) AS "values", count(*) FILTER (WHERE regexp_matches(wiek, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(wiek, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(wiek, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(wiek, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(wiek, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'adres' AS column_name, count(adres) AS "values", count(*) FILTER (WHERE regexp_matches(adres, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(adres, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(adres, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(adres, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(adres, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'telefon' AS column_name, count(telefon) AS "values", count(*) FILTER (WHERE regexp_matches(telefon, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(telefon, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(telefon, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(telefon, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(telefon, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkli' AS table_name, 'plec' AS column_name, count(plec) AS "values", count(*) FILTER (WHERE regexp_matches(plec, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(plec, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(plec, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(plec, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(plec, ',')) AS commas FROM etlkli
UNION ALL
SELECT 'etlkraje' AS table_name, 'krajprod' AS column_name, count(krajprod) AS "values", count(*) FILTER (WHERE regexp_matches(krajprod, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(krajprod, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(krajprod, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(krajprod, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(krajprod, ',')) AS commas FROM etlkraje
UNION ALL
SELECT 'etlnosniki' AS table_name, 'status' AS column_name, count(status) AS "values", count(*) FILTER (WHERE regexp_matches(status, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(status, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(status, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(status, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(status, ',')) AS commas FROM etlnosniki
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'nazwisko' AS column_name, count(nazwisko) AS "values", count(*) FILTER (WHERE regexp_matches(nazwisko, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(nazwisko, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(nazwisko, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(nazwisko, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(nazwisko, ',')) AS commas FROM etlrezyserzy
UNION ALL
SELECT 'etlrezyserzy' AS table_name, 'imie' AS column_name, count(imie) AS "values", count(*) FILTER (WHERE regexp_matches(imie, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(imie, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(imie, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(imie, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(imie, ',')) AS commas FROM etlrezyserzy
UNION ALL
SELECT 'etlrodzaje' AS table_name, 'rodzajfil' AS column_name, count(rodzajfil) AS "values", count(*) FILTER (WHERE regexp_matches(rodzajfil, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(rodzajfil, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(rodzajfil, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(rodzajfil, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(rodzajfil, ',')) AS commas FROM etlrodzaje
UNION ALL
SELECT 'etlwypo' AS table_name, 'dataw' AS column_name, count(dataw) AS "values", count(*) FILTER (WHERE regexp_matches(dataw, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(dataw, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(dataw, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(dataw, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(dataw, ',')) AS commas FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'dataz' AS column_name, count(dataz) AS "values", count(*) FILTER (WHERE regexp_matches(dataz, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(dataz, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(dataz, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(dataz, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(dataz, ',')) AS commas FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'ile_nosnikow' AS column_name, count(ile_nosnikow) AS "values", count(*) FILTER (WHERE regexp_matches(ile_nosnikow, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(ile_nosnikow, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(ile_nosnikow, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(ile_nosnikow, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(ile_nosnikow, ',')) AS commas FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'kwota' AS column_name, count(kwota) AS "values", count(*) FILTER (WHERE regexp_matches(kwota, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(kwota, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(kwota, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(kwota, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(kwota, ',')) AS commas FROM etlwypo
UNION ALL
SELECT 'etlwypo' AS table_name, 'file_name' AS column_name, count(file_name) AS "values", count(*) FILTER (WHERE regexp_matches(file_name, '[ąćęłńóśźżĄĆĘŁŃÓŚŹŻ]')) AS polish, count(*) FILTER (WHERE regexp_matches(file_name, '[\x{0300}-\x{036F}]')) AS combining, count(*) FILTER (WHERE regexp_matches(file_name, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')) AS padded, count(*) FILTER (WHERE regexp_matches(file_name, '[\[\]]')) AS brackets, count(*) FILTER (WHERE contains(file_name, ',')) AS commas FROM etlwypo

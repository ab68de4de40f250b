-- Film title variants grouped by a normalized form.
SELECT trim(regexp_replace(lower(translate(nfc_normalize(tytul), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ')), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS normalized,
       count(DISTINCT tytul) AS variants, count(DISTINCT idfilm) AS films
FROM etlfilmy
GROUP BY 1

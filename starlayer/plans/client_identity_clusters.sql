-- Households: client ids linked through shared phone or address keys, transitively.
WITH RECURSIVE digits AS (
    SELECT idklient, regexp_replace(telefon, '[^0-9]', '', 'g') AS d, adres FROM etlkli
),
keys AS (
    SELECT idklient, 'p:' || CASE WHEN length(d) = 11 AND starts_with(d, '48') THEN substr(d, 3) ELSE d END AS key
    FROM digits
    WHERE length(CASE WHEN length(d) = 11 AND starts_with(d, '48') THEN substr(d, 3) ELSE d END) = 9
    UNION
    SELECT idklient, 'a:' || trim(regexp_replace(lower(translate(adres, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ')), '\s+', ' ', 'g'))
    FROM etlkli
    WHERE trim(regexp_replace(lower(translate(adres, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ')), '\s+', ' ', 'g')) <> ''
),
links AS (SELECT DISTINCT k1.idklient AS a, k2.idklient AS b FROM keys k1 JOIN keys k2 ON k1.key = k2.key),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
labels AS (
    SELECT n.idklient, coalesce(min(r.b), n.idklient) AS cluster_id
    FROM (SELECT DISTINCT idklient FROM etlkli) n LEFT JOIN reach r ON r.a = n.idklient
    GROUP BY n.idklient
)
SELECT idklient, least(cluster_id, idklient) AS cluster_id, count(*) OVER (PARTITION BY least(cluster_id, idklient)) AS cluster_size
FROM labels

-- Per household: clients, distinct rentals named under any of its clients, and their distinct rented items.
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
),
households AS (
    SELECT idklient, least(cluster_id, idklient) AS cluster_id FROM labels
),
sizes AS (SELECT cluster_id, count(*) AS clients FROM households GROUP BY 1),
household_rentals AS (
    SELECT DISTINCT h.cluster_id, w.idwypo
    FROM etlwypo w JOIN households h ON h.idklient = w.idklient
),
items AS (SELECT idwypo, count(*) AS n FROM (SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL) GROUP BY 1),
activity AS (
    SELECT hr.cluster_id, count(*) AS rentals, coalesce(sum(i.n), 0) AS items
    FROM household_rentals hr LEFT JOIN items i ON i.idwypo = hr.idwypo GROUP BY 1
)
SELECT s.cluster_id, s.clients, coalesce(a.rentals, 0) AS rentals, coalesce(a.items, 0) AS items
FROM sizes s LEFT JOIN activity a ON a.cluster_id = s.cluster_id

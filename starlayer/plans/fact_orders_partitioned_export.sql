-- Fact rows per month of the collapsed rental date ('unknown' unless one real date).
-- A rolled-up value is string_agg(DISTINCT v ORDER BY v) with brackets deleted.
WITH items AS (
    SELECT DISTINCT CAST(idwypo AS VARCHAR) AS rental_id, CAST(idnosnik AS VARCHAR) AS carrier_id
    FROM etlwypo_nos
),
rental_clients AS (
    SELECT CAST(idwypo AS VARCHAR) AS rental_id,
           translate(coalesce(string_agg(DISTINCT CAST(idklient AS VARCHAR), ', '
                                         ORDER BY CAST(idklient AS VARCHAR)), ''), '[]', '') AS client_text,
           translate(coalesce(string_agg(DISTINCT translate(nullif(dataw, ''), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ'), ', '
                                         ORDER BY translate(nullif(dataw, ''), 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ')), ''),
                     '[]', '') AS rental_date_text
    FROM etlwypo
    GROUP BY 1
),
fact AS (
    SELECT i.carrier_id, r.client_text, r.rental_date_text
    FROM items i JOIN rental_clients r ON i.rental_id = r.rental_id
)
SELECT coalesce(strftime((CASE WHEN regexp_full_match(rental_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(rental_date_text, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(rental_date_text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(rental_date_text, '%d.%m.%Y') AS DATE) END), '%Y-%m'), 'unknown') AS month, count(*) AS rows
FROM fact
GROUP BY 1

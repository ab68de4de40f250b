-- Tables of the silver layer with their rows.
SELECT 'movies' AS table_name, count(*) AS row_count FROM etlfilmy
UNION ALL
SELECT 'movie_country' AS table_name, count(*) AS row_count FROM etlfil_kra
UNION ALL
SELECT 'movie_genre' AS table_name, count(*) AS row_count FROM etlfil_rodz
UNION ALL
SELECT 'clients' AS table_name, count(*) AS row_count FROM etlkli
UNION ALL
SELECT 'countries' AS table_name, count(*) AS row_count FROM etlkraje
UNION ALL
SELECT 'copies' AS table_name, count(*) AS row_count FROM etlnosniki
UNION ALL
SELECT 'directors' AS table_name, count(*) AS row_count FROM etlrezyserzy
UNION ALL
SELECT 'genres' AS table_name, count(*) AS row_count FROM etlrodzaje
UNION ALL
SELECT 'rentals' AS table_name, count(*) AS row_count FROM etlwypo
UNION ALL
SELECT 'rental_items' AS table_name, count(*) AS row_count FROM etlwypo_nos

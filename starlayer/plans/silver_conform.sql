-- Silver tables: source rows, English column names in order, plus the load time.
SELECT 'movies' AS table_name, count(*) AS row_count, 'movie_id,title,director_id,price,color,duration,description,loaded_time' AS columns FROM etlfilmy
UNION ALL
SELECT 'movie_country' AS table_name, count(*) AS row_count, 'movie_id,country_id,loaded_time' AS columns FROM etlfil_kra
UNION ALL
SELECT 'movie_genre' AS table_name, count(*) AS row_count, 'movie_id,genre_id,loaded_time' AS columns FROM etlfil_rodz
UNION ALL
SELECT 'clients' AS table_name, count(*) AS row_count, 'client_id,surname,first_name,age,address,phone,gender,loaded_time' AS columns FROM etlkli
UNION ALL
SELECT 'countries' AS table_name, count(*) AS row_count, 'country_id,production_country,loaded_time' AS columns FROM etlkraje
UNION ALL
SELECT 'copies' AS table_name, count(*) AS row_count, 'carrier_id,movie_id,status,loaded_time' AS columns FROM etlnosniki
UNION ALL
SELECT 'directors' AS table_name, count(*) AS row_count, 'director_id,surname,first_name,loaded_time' AS columns FROM etlrezyserzy
UNION ALL
SELECT 'genres' AS table_name, count(*) AS row_count, 'genre_id,film_genre,loaded_time' AS columns FROM etlrodzaje
UNION ALL
SELECT 'rentals' AS table_name, count(*) AS row_count, 'rental_id,client_id,rental_date,return_date,number_of_carriers,amount,loaded_time' AS columns FROM etlwypo
UNION ALL
SELECT 'rental_items' AS table_name, count(*) AS row_count, 'rental_id,carrier_id,loaded_time' AS columns FROM etlwypo_nos

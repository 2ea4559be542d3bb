-- Missing, token, blank and distinct values per staged listing column.
SELECT 'annonce_id' AS column_name, count(*) FILTER (WHERE "annonce_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE "annonce_id" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "annonce_id" IS NOT NULL AND length(trim("annonce_id", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "annonce_id") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'date_publication' AS column_name, count(*) FILTER (WHERE "date_publication" IS NULL) AS nulls,
       count(*) FILTER (WHERE "date_publication" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "date_publication" IS NOT NULL AND length(trim("date_publication", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "date_publication") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'titre' AS column_name, count(*) FILTER (WHERE "titre" IS NULL) AS nulls,
       count(*) FILTER (WHERE "titre" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "titre" IS NOT NULL AND length(trim("titre", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "titre") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'ville' AS column_name, count(*) FILTER (WHERE "ville" IS NULL) AS nulls,
       count(*) FILTER (WHERE "ville" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "ville" IS NOT NULL AND length(trim("ville", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "ville") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'quartier' AS column_name, count(*) FILTER (WHERE "quartier" IS NULL) AS nulls,
       count(*) FILTER (WHERE "quartier" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "quartier" IS NOT NULL AND length(trim("quartier", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "quartier") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'type_bien' AS column_name, count(*) FILTER (WHERE "type_bien" IS NULL) AS nulls,
       count(*) FILTER (WHERE "type_bien" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "type_bien" IS NOT NULL AND length(trim("type_bien", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "type_bien") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'transaction' AS column_name, count(*) FILTER (WHERE "transaction" IS NULL) AS nulls,
       count(*) FILTER (WHERE "transaction" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "transaction" IS NOT NULL AND length(trim("transaction", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "transaction") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'prix' AS column_name, count(*) FILTER (WHERE "prix" IS NULL) AS nulls,
       count(*) FILTER (WHERE "prix" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "prix" IS NOT NULL AND length(trim("prix", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "prix") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'surface' AS column_name, count(*) FILTER (WHERE "surface" IS NULL) AS nulls,
       count(*) FILTER (WHERE "surface" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "surface" IS NOT NULL AND length(trim("surface", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "surface") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'nb_chambres' AS column_name, count(*) FILTER (WHERE "nb_chambres" IS NULL) AS nulls,
       count(*) FILTER (WHERE "nb_chambres" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "nb_chambres" IS NOT NULL AND length(trim("nb_chambres", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "nb_chambres") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'nb_salles_bain' AS column_name, count(*) FILTER (WHERE "nb_salles_bain" IS NULL) AS nulls,
       count(*) FILTER (WHERE "nb_salles_bain" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "nb_salles_bain" IS NOT NULL AND length(trim("nb_salles_bain", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "nb_salles_bain") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'etage' AS column_name, count(*) FILTER (WHERE "etage" IS NULL) AS nulls,
       count(*) FILTER (WHERE "etage" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "etage" IS NOT NULL AND length(trim("etage", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "etage") AS distinct_values
FROM annonces_raw
UNION ALL
SELECT 'annee_construction' AS column_name, count(*) FILTER (WHERE "annee_construction" IS NULL) AS nulls,
       count(*) FILTER (WHERE "annee_construction" IN ('[null]', 'nan')) AS tokens,
       count(*) FILTER (WHERE "annee_construction" IS NOT NULL AND length(trim("annee_construction", chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS blanks,
       count(DISTINCT "annee_construction") AS distinct_values
FROM annonces_raw

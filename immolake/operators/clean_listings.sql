-- Clean listings: one typed, validated, enriched row per listing id, run date 2026-05-19.
-- Written for DuckDB over the staged table registered as the view annonces_raw.
WITH tokens AS (
  SELECT
    CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS annonce_id,
    CASE WHEN date_publication IN ('[null]', 'nan') THEN NULL ELSE date_publication END AS date_publication,
    CASE WHEN titre IN ('[null]', 'nan') THEN NULL ELSE titre END AS titre,
    CASE WHEN ville IN ('[null]', 'nan') THEN NULL ELSE ville END AS ville,
    CASE WHEN quartier IN ('[null]', 'nan') THEN NULL ELSE quartier END AS quartier,
    CASE WHEN type_bien IN ('[null]', 'nan') THEN NULL ELSE type_bien END AS type_bien,
    CASE WHEN "transaction" IN ('[null]', 'nan') THEN NULL ELSE "transaction" END AS "transaction",
    CASE WHEN prix IN ('[null]', 'nan') THEN NULL ELSE prix END AS prix,
    CASE WHEN surface IN ('[null]', 'nan') THEN NULL ELSE surface END AS surface,
    CASE WHEN nb_chambres IN ('[null]', 'nan') THEN NULL ELSE nb_chambres END AS nb_chambres,
    CASE WHEN nb_salles_bain IN ('[null]', 'nan') THEN NULL ELSE nb_salles_bain END AS nb_salles_bain,
    CASE WHEN etage IN ('[null]', 'nan') THEN NULL ELSE etage END AS etage,
    CASE WHEN annee_construction IN ('[null]', 'nan') THEN NULL ELSE annee_construction END AS annee_construction,
    date_extraction, src_file, src_line
  FROM annonces_raw
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY annonce_id ORDER BY date_extraction, src_file, src_line) AS rn
    FROM tokens
  ) WHERE rn = 1
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(prix, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(prix) AS DOUBLE) END AS p,
    CASE WHEN regexp_matches(surface, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(surface) AS DOUBLE) END AS s,
    CASE WHEN regexp_matches(nb_chambres, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN trunc(TRY_CAST(trim(nb_chambres) AS DOUBLE)) END AS rooms,
    CASE WHEN regexp_matches(nb_salles_bain, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN trunc(TRY_CAST(trim(nb_salles_bain) AS DOUBLE)) END AS baths,
    CASE WHEN regexp_matches(etage, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN trunc(TRY_CAST(trim(etage) AS DOUBLE)) END AS floor_,
    CASE WHEN regexp_matches(annee_construction, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN trunc(TRY_CAST(trim(annee_construction) AS DOUBLE)) END AS year_built,
    CASE WHEN regexp_matches(date_publication, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN CAST(try_strptime(date_publication, '%Y-%m-%d') AS DATE) END AS d
  FROM firsts
),
valid AS (
  SELECT * FROM parsed
  WHERE annonce_id IS NOT NULL AND p IS NOT NULL AND s IS NOT NULL
    AND p >= 1000 AND s >= 10 AND s <= 5000
),
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
features AS (
  SELECT
    annonce_id,
    coalesce(d, DATE '2026-05-19') AS date_publication,
    titre,
    replace(replace(upper(trim(ville, ws.chars)), 'È', 'E'), 'É', 'E') AS ville,
    coalesce(upper(substr(trim(quartier, ws.chars), 1, 1)) || lower(substr(trim(quartier, ws.chars), 2)), 'Inconnu') AS quartier,
    coalesce(upper(substr(trim(type_bien, ws.chars), 1, 1)) || lower(substr(trim(type_bien, ws.chars), 2)), 'Autre') AS type_bien,
    upper(substr(trim("transaction", ws.chars), 1, 1)) || lower(substr(trim("transaction", ws.chars), 2)) AS "transaction",
    p, s,
    coalesce(rooms, 0) AS rooms, coalesce(baths, 0) AS baths, coalesce(floor_, 0) AS floor_,
    coalesce(year_built, 2020) AS year_built
  FROM valid, ws
)
SELECT
  annonce_id, date_publication, titre, ville, quartier, type_bien, "transaction",
  CAST(p AS DECIMAL(12, 2)) AS prix_mad,
  CAST(round(s) AS INTEGER) AS surface_m2,
  CAST(rooms AS INTEGER) AS nb_chambres,
  CAST(baths AS INTEGER) AS nb_salles_bain,
  CAST(floor_ AS INTEGER) AS etage,
  CAST(year_built AS INTEGER) AS annee_construction,
  CAST(CASE WHEN s > 0 THEN round_even(p / s * 100, 0) / 100 ELSE 0 END AS DECIMAL(12, 2)) AS prix_m2,
  CAST(greatest(0, 2026 - year_built) AS INTEGER) AS age_bien,
  CASE WHEN p < 300000 THEN 'Economique' WHEN p < 1000000 THEN 'Moyen standing'
       WHEN p < 3000000 THEN 'Haut standing' ELSE 'Luxe' END AS categorie_prix,
  CASE WHEN s < 80 THEN 'Petit (< 80 m²)' WHEN s <= 150 THEN 'Moyen (80-150 m²)'
       ELSE 'Grand (> 150 m²)' END AS categorie_surface,
  CAST(year(date_publication) AS INTEGER) AS annonce_annee,
  CAST(month(date_publication) AS INTEGER) AS annonce_mois,
  CAST(quarter(date_publication) AS INTEGER) AS annonce_trimestre
FROM features

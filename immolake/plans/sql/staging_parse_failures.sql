-- Present staged values per column and those the cleaning rules cannot read.
WITH t AS (
  SELECT CASE WHEN date_publication IN ('[null]', 'nan') THEN NULL ELSE date_publication END AS date_publication,
         CASE WHEN prix IN ('[null]', 'nan') THEN NULL ELSE prix END AS prix,
         CASE WHEN surface IN ('[null]', 'nan') THEN NULL ELSE surface END AS surface,
         CASE WHEN nb_chambres IN ('[null]', 'nan') THEN NULL ELSE nb_chambres END AS nb_chambres,
         CASE WHEN nb_salles_bain IN ('[null]', 'nan') THEN NULL ELSE nb_salles_bain END AS nb_salles_bain,
         CASE WHEN etage IN ('[null]', 'nan') THEN NULL ELSE etage END AS etage,
         CASE WHEN annee_construction IN ('[null]', 'nan') THEN NULL ELSE annee_construction END AS annee_construction
  FROM annonces_raw
),
u AS (
  UNPIVOT t ON prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction INTO NAME column_name VALUE v
)
SELECT column_name, count(*) AS present,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(v, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'), false)) AS unparsed
FROM u GROUP BY column_name
UNION ALL
SELECT 'date_publication', count(date_publication),
       count(*) FILTER (WHERE date_publication IS NOT NULL AND NOT (
         regexp_matches(date_publication, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         AND try_strptime(date_publication, '%Y-%m-%d') IS NOT NULL))
FROM t

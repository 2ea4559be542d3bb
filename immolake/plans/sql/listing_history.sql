-- Versions of each listing id with their period of validity.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
cells AS (
  SELECT annonce_id, date_extraction, src_file, src_line, prix, surface,
         CASE WHEN ville NOT IN ('[null]', 'nan') THEN trim(ville, chars) END AS v,
         CASE WHEN quartier NOT IN ('[null]', 'nan') THEN trim(quartier, chars) END AS q,
         CASE WHEN type_bien NOT IN ('[null]', 'nan') THEN trim(type_bien, chars) END AS t,
         CASE WHEN "transaction" NOT IN ('[null]', 'nan') THEN trim("transaction", chars) END AS tr
  FROM annonces_raw, ws WHERE annonce_id NOT IN ('[null]', 'nan')
),
states AS (
  SELECT annonce_id, date_extraction, arg_max(struct_pack(
      ville := replace(replace(upper(v), 'È', 'E'), 'É', 'E'),
      quartier := coalesce(upper(substr(q, 1, 1)) || lower(substr(q, 2)), 'Inconnu'),
      type_bien := coalesce(upper(substr(t, 1, 1)) || lower(substr(t, 2)), 'Autre'),
      "transaction" := upper(substr(tr, 1, 1)) || lower(substr(tr, 2)),
      prix := CASE WHEN regexp_matches(prix, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN TRY_CAST(trim(prix) AS DOUBLE) END,
      surface := CASE WHEN regexp_matches(surface, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
                      THEN TRY_CAST(trim(surface) AS DOUBLE) END), (src_file, src_line)) AS s
  FROM cells GROUP BY 1, 2
),
changes AS (
  SELECT *, lag(s) OVER (PARTITION BY annonce_id ORDER BY date_extraction) AS before FROM states
)
SELECT annonce_id, row_number() OVER w AS version, date_extraction AS valid_from,
       lead(date_extraction) OVER w AS valid_to, s.ville, s.quartier, s.type_bien, s."transaction", s.prix, s.surface
FROM changes WHERE s IS DISTINCT FROM before
WINDOW w AS (PARTITION BY annonce_id ORDER BY date_extraction)

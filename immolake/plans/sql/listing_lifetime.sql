-- Weeks between a listing's first and last weekly extraction, per city and property type.
WITH spans AS (
  SELECT CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS annonce_id,
         min(date_extraction) AS f, max(date_extraction) AS l, count(DISTINCT date_extraction) AS seen
  FROM annonces_raw WHERE annonce_id IS NOT NULL AND annonce_id NOT IN ('[null]', 'nan') GROUP BY 1
)
SELECT c.ville, c.type_bien, count(*) AS listings,
       avg((CAST(s.l AS DATE) - CAST(s.f AS DATE)) / 7.0) AS avg_weeks_listed,
       max((CAST(s.l AS DATE) - CAST(s.f AS DATE)) / 7.0) AS max_weeks_listed,
       count(*) FILTER (WHERE s.seen = 1) / count(*) AS share_seen_once,
       avg(s.seen) AS avg_extractions
FROM clean_listings c JOIN spans s ON s.annonce_id = c.annonce_id
GROUP BY c.ville, c.type_bien

-- Listings on offer, entering and leaving per city and extraction day.
WITH seen AS (
  SELECT annonce_id, CAST(date_extraction AS DATE) AS d FROM annonces_raw
), spans AS (
  SELECT c.ville, s.annonce_id, min(s.d) AS f, max(s.d) AS l
  FROM clean_listings c JOIN seen s ON s.annonce_id = c.annonce_id GROUP BY 1, 2
)
SELECT s.ville, d.d AS extraction_day, count(*) AS active,
       count(*) FILTER (WHERE s.f = d.d) AS entered, count(*) FILTER (WHERE s.l = d.d) AS leaving
FROM spans s JOIN (SELECT DISTINCT d FROM seen) d ON d.d BETWEEN s.f AND s.l
GROUP BY 1, 2

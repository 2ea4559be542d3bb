-- Districts per city and shares of unknown and blank districts.
SELECT ville, count(*) AS listings, count(DISTINCT quartier) AS districts,
       count(*) FILTER (WHERE quartier = 'Inconnu') / count(*) AS unknown_share,
       count(*) FILTER (WHERE quartier = '') / count(*) AS blank_share
FROM clean_listings GROUP BY ville

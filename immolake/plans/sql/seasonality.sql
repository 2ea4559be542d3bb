-- Listings per quarter and per month within quarter, all years pooled.
SELECT annonce_trimestre AS trimestre, annonce_mois AS mois, count(*) AS listings
FROM clean_listings GROUP BY GROUPING SETS ((annonce_trimestre), (annonce_trimestre, annonce_mois))

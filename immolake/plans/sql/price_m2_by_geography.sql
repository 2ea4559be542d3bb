-- Mean price per m² per (city, district).
SELECT ville, quartier, count(*) AS listings, sum(CAST(prix_m2 AS DOUBLE)) / count(prix_m2) AS avg_price_m2
FROM clean_listings GROUP BY ville, quartier

-- Mean price per property type.
SELECT type_bien, sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price, count(*) AS listings
FROM clean_listings GROUP BY type_bien

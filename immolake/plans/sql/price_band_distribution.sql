-- Count, share and mean price per price band.
SELECT categorie_prix, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share,
       sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price
FROM clean_listings GROUP BY categorie_prix

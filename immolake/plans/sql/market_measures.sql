-- The four central measures per transaction value.
SELECT "transaction", count(*) AS listings,
       sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price,
       sum(CAST(surface_m2 AS DOUBLE)) / count(surface_m2) AS avg_surface,
       sum(CAST(prix_m2 AS DOUBLE)) / count(prix_m2) AS avg_price_m2
FROM clean_listings GROUP BY "transaction"

-- Headline cards: listing count, mean price, mean surface.
SELECT count(*) AS listings,
       sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price,
       sum(CAST(surface_m2 AS DOUBLE)) / count(surface_m2) AS avg_surface
FROM clean_listings

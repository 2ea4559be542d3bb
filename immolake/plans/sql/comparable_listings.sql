-- The five closest listings of the same district, type and transaction, by surface, bedrooms and id.
WITH pairs AS (
  SELECT a.annonce_id, b.annonce_id AS comparable_id, b.surface_m2 - a.surface_m2 AS surface_gap,
         a.prix_m2, b.prix_m2 AS comparable_prix_m2,
         row_number() OVER (PARTITION BY a.annonce_id ORDER BY abs(b.surface_m2 - a.surface_m2),
                            abs(b.nb_chambres - a.nb_chambres), b.annonce_id) AS rank
  FROM clean_listings a JOIN clean_listings b
    ON a.ville IS NOT DISTINCT FROM b.ville AND a.quartier = b.quartier AND a.type_bien = b.type_bien
   AND a.transaction IS NOT DISTINCT FROM b.transaction AND a.annonce_id <> b.annonce_id
)
SELECT annonce_id, CAST(rank AS INT) AS rank, comparable_id, surface_gap, prix_m2, comparable_prix_m2
FROM pairs WHERE rank <= 5

-- Year-over-year change of the mean sale price per m² per city and type.
WITH y AS (
  SELECT ville, type_bien, annonce_annee AS annee, count(*) AS listings,
         sum(CAST(prix_m2 AS DOUBLE)) / count(prix_m2) AS avg_price_m2
  FROM clean_listings WHERE "transaction" = 'Vente' GROUP BY 1, 2, 3
)
SELECT a.ville, a.type_bien, CAST(a.annee AS INTEGER) AS annee, a.listings, a.avg_price_m2,
       b.avg_price_m2 AS prev_avg_price_m2, a.avg_price_m2 / b.avg_price_m2 - 1 AS change
FROM y a LEFT JOIN y b ON b.ville IS NOT DISTINCT FROM a.ville AND b.type_bien = a.type_bien AND b.annee = a.annee - 1

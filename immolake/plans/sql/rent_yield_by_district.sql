-- Gross rental yield per district having both sales and rentals.
WITH g AS (
  SELECT ville, quartier,
         count(*) FILTER (WHERE "transaction" = 'Vente') AS sale_listings,
         count(*) FILTER (WHERE "transaction" = 'Location') AS rent_listings,
         sum(CAST(prix_m2 AS DOUBLE)) FILTER (WHERE "transaction" = 'Vente')
           / nullif(count(*) FILTER (WHERE "transaction" = 'Vente'), 0) AS sale_price_m2,
         sum(CAST(prix_m2 AS DOUBLE)) FILTER (WHERE "transaction" = 'Location')
           / nullif(count(*) FILTER (WHERE "transaction" = 'Location'), 0) AS rent_price_m2
  FROM clean_listings GROUP BY ville, quartier
)
SELECT *, 12 * rent_price_m2 / sale_price_m2 AS gross_yield FROM g
WHERE sale_listings > 0 AND rent_listings > 0

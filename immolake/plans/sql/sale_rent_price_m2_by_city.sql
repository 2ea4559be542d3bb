-- Mean price per m² of sales and rentals per city.
SELECT ville,
       count(*) FILTER (WHERE "transaction" = 'Vente') AS sale_listings,
       sum(CAST(prix_m2 AS DOUBLE)) FILTER (WHERE "transaction" = 'Vente')
         / nullif(count(*) FILTER (WHERE "transaction" = 'Vente'), 0) AS sale_price_m2,
       count(*) FILTER (WHERE "transaction" = 'Location') AS rent_listings,
       sum(CAST(prix_m2 AS DOUBLE)) FILTER (WHERE "transaction" = 'Location')
         / nullif(count(*) FILTER (WHERE "transaction" = 'Location'), 0) AS rent_price_m2
FROM clean_listings GROUP BY ville

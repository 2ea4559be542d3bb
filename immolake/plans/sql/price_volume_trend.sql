-- Listing count and mean price per publication month.
SELECT CAST(date_trunc('month', date_publication) AS DATE) AS month, count(*) AS listings,
       sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price
FROM clean_listings GROUP BY 1

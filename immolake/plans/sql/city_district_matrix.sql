-- Mean price by city and district with city subtotals and a grand total.
SELECT ville, quartier,
       CAST(CASE grouping(ville, quartier) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       sum(CAST(prix_mad AS DOUBLE)) / count(prix_mad) AS avg_price, count(*) AS listings
FROM clean_listings GROUP BY ROLLUP (ville, quartier)

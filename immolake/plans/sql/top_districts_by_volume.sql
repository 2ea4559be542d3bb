-- Ten districts with the most listings.
SELECT ville, quartier, count(*) AS listings
FROM clean_listings GROUP BY ville, quartier
ORDER BY listings DESC, ville, quartier LIMIT 10

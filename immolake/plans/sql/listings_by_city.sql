-- Listings per city.
SELECT ville, count(*) AS listings FROM clean_listings GROUP BY ville

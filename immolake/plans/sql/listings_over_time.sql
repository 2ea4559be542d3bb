-- Listings per publication month.
SELECT CAST(date_trunc('month', date_publication) AS DATE) AS month, count(*) AS listings
FROM clean_listings GROUP BY 1

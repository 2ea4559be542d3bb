-- Listings per transaction once a missing transaction reads 'Inconnu'.
SELECT coalesce("transaction", 'Inconnu') AS "transaction", count(*) AS listings
FROM clean_listings GROUP BY 1

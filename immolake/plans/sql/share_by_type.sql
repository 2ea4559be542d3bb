-- Count and share of listings per property type.
SELECT type_bien, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM clean_listings GROUP BY type_bien

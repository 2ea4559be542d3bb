-- Count and share of listings per transaction, NULL its own slice.
SELECT "transaction", count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM clean_listings GROUP BY "transaction"

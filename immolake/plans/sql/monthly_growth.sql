-- Month-over-month growth of the listing count against the previous calendar month.
WITH m AS (
  SELECT annonce_annee * 12 + annonce_mois - 1 AS idx, count(*) AS n FROM clean_listings GROUP BY 1
)
SELECT CAST(a.idx // 12 AS INTEGER) AS annee, CAST(a.idx % 12 + 1 AS INTEGER) AS mois,
       a.n AS listings, coalesce(b.n, 0) AS prev_listings,
       CASE WHEN coalesce(b.n, 0) = 0 THEN 0.0 ELSE (a.n - b.n) / CAST(b.n AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1

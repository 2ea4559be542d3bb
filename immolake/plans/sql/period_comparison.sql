-- Quarter N against the whole calendar quarter before.
WITH q AS (
  SELECT annonce_annee * 4 + annonce_trimestre - 1 AS idx, count(*) AS n FROM clean_listings GROUP BY 1
)
SELECT CAST(a.idx // 4 AS INTEGER) AS annee, CAST(a.idx % 4 + 1 AS INTEGER) AS trimestre,
       a.n AS listings, coalesce(b.n, 0) AS prev_listings,
       CASE WHEN coalesce(b.n, 0) = 0 THEN 0.0 ELSE (a.n - b.n) / CAST(b.n AS DOUBLE) END AS growth
FROM q a LEFT JOIN q b ON b.idx = a.idx - 1

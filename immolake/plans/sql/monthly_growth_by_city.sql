-- Month-over-month growth per city over the months that have any listing.
WITH months AS (SELECT DISTINCT annonce_annee * 12 + annonce_mois - 1 AS idx FROM clean_listings),
c AS (SELECT ville, annonce_annee * 12 + annonce_mois - 1 AS idx, count(*) AS n FROM clean_listings GROUP BY 1, 2),
cand AS (
  SELECT DISTINCT ville, idx FROM (SELECT ville, idx FROM c UNION ALL SELECT ville, idx + 1 FROM c)
  WHERE idx IN (SELECT idx FROM months)
)
SELECT k.ville, CAST(k.idx // 12 AS INTEGER) AS annee, CAST(k.idx % 12 + 1 AS INTEGER) AS mois,
       coalesce(a.n, 0) AS listings, coalesce(b.n, 0) AS prev_listings,
       CASE WHEN coalesce(b.n, 0) = 0 THEN 0.0 ELSE (coalesce(a.n, 0) - b.n) / CAST(b.n AS DOUBLE) END AS growth
FROM cand k
LEFT JOIN c a ON a.ville IS NOT DISTINCT FROM k.ville AND a.idx = k.idx
LEFT JOIN c b ON b.ville IS NOT DISTINCT FROM k.ville AND b.idx = k.idx - 1

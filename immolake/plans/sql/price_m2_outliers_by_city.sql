-- Sale listings beyond 1.5 interquartile ranges of their city's price per m² quartiles.
WITH s AS (SELECT * FROM clean_listings WHERE "transaction" = 'Vente'),
q AS (
  SELECT ville, quantile_cont(CAST(prix_m2 AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(prix_m2 AS DOUBLE), 0.75) AS q3
  FROM s GROUP BY ville HAVING count(*) >= 20
)
SELECT s.annonce_id, s.ville, CAST(s.prix_m2 AS DOUBLE) AS prix_m2, q.q1, q.q3
FROM s JOIN q ON s.ville = q.ville
WHERE CAST(s.prix_m2 AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) OR CAST(s.prix_m2 AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)

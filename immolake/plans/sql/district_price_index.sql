-- Median sale price per m2 per district and month, carried forward, with its index.
WITH sales AS (
  SELECT ville, quartier, CAST(date_trunc('month', date_publication) AS DATE) AS month, count(*) AS sales,
         median(CAST(prix_m2 AS DOUBLE)) AS med
  FROM clean_listings WHERE "transaction" = 'Vente' GROUP BY 1, 2, 3
), ends AS (
  SELECT ville, quartier, min(month) AS f, greatest(max(month), DATE '2026-05-01') AS l FROM sales GROUP BY 1, 2
), months AS (
  SELECT ville, quartier, f, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM ends
), filled AS (
  SELECT m.ville, m.quartier, m.f, m.month, coalesce(s.sales, 0) AS sales,
         last_value(s.med IGNORE NULLS) OVER (PARTITION BY m.ville, m.quartier ORDER BY m.month) AS med
  FROM months m LEFT JOIN sales s ON s.ville IS NOT DISTINCT FROM m.ville
       AND s.quartier IS NOT DISTINCT FROM m.quartier AND s.month = m.month
)
SELECT ville, quartier, month, sales, med AS median_price_m2,
       100 * med / first_value(med) OVER (PARTITION BY ville, quartier ORDER BY month) AS price_index
FROM filled

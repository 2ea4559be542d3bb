-- Monthly growth under each saved view; the month before is counted past the view's period.
WITH matched AS (
  SELECT f.filter_id, date_trunc('month', c.date_publication) AS month,
         (f.date_from IS NULL OR c.date_publication >= f.date_from)
         AND (f.date_to IS NULL OR c.date_publication <= f.date_to) AS inside
  FROM report_filters f JOIN clean_listings c ON
      (f.villes IS NULL OR len(f.villes) = 0 OR list_has_any(f.villes, [c.ville]) OR (c.ville IS NULL AND list_contains(list_transform(f.villes, lambda x: x IS NULL), true)))
  AND (f.types_bien IS NULL OR len(f.types_bien) = 0 OR list_has_any(f.types_bien, [c.type_bien]) OR (c.type_bien IS NULL AND list_contains(list_transform(f.types_bien, lambda x: x IS NULL), true)))
  AND (f.transactions IS NULL OR len(f.transactions) = 0 OR list_has_any(f.transactions, [c."transaction"]) OR (c."transaction" IS NULL AND list_contains(list_transform(f.transactions, lambda x: x IS NULL), true)))
  AND (f.prix_min IS NULL OR c.prix_mad >= f.prix_min) AND (f.prix_max IS NULL OR c.prix_mad <= f.prix_max)
  AND (f.surface_min IS NULL OR c.surface_m2 >= f.surface_min) AND (f.surface_max IS NULL OR c.surface_m2 <= f.surface_max)
), months AS (
  SELECT DISTINCT f.filter_id, date_trunc('month', c.date_publication) AS month FROM report_filters f JOIN clean_listings c
  ON (f.date_from IS NULL OR c.date_publication >= f.date_from) AND (f.date_to IS NULL OR c.date_publication <= f.date_to)
), counts AS (
  SELECT m.filter_id, m.month, count(*) FILTER (WHERE x.month = m.month AND x.inside) AS n,
         count(*) FILTER (WHERE x.month = m.month - INTERVAL 1 MONTH) AS p
  FROM months m JOIN matched x ON x.filter_id = m.filter_id GROUP BY 1, 2
)
SELECT filter_id, year(month) AS annee, month(month) AS mois, n AS listings, p AS prev_listings,
       CASE WHEN p = 0 THEN 0 ELSE (n - p) / p END AS growth
FROM counts WHERE n > 0 OR p > 0

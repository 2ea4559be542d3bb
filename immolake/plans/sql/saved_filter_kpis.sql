-- Headline measures under each saved dashboard view.
SELECT f.filter_id, count(c.annonce_id) AS listings,
       sum(CAST(c.prix_mad AS DOUBLE)) / count(c.prix_mad) AS avg_price,
       sum(CAST(c.surface_m2 AS DOUBLE)) / count(c.surface_m2) AS avg_surface
FROM report_filters f LEFT JOIN clean_listings c ON
      (f.villes IS NULL OR len(f.villes) = 0 OR list_has_any(f.villes, [c.ville]) OR (c.ville IS NULL AND list_contains(list_transform(f.villes, lambda x: x IS NULL), true)))
  AND (f.types_bien IS NULL OR len(f.types_bien) = 0 OR list_has_any(f.types_bien, [c.type_bien]) OR (c.type_bien IS NULL AND list_contains(list_transform(f.types_bien, lambda x: x IS NULL), true)))
  AND (f.transactions IS NULL OR len(f.transactions) = 0 OR list_has_any(f.transactions, [c."transaction"]) OR (c."transaction" IS NULL AND list_contains(list_transform(f.transactions, lambda x: x IS NULL), true)))
  AND (f.prix_min IS NULL OR c.prix_mad >= f.prix_min) AND (f.prix_max IS NULL OR c.prix_mad <= f.prix_max)
  AND (f.surface_min IS NULL OR c.surface_m2 >= f.surface_min) AND (f.surface_max IS NULL OR c.surface_m2 <= f.surface_max)
  AND (f.date_from IS NULL OR c.date_publication >= f.date_from) AND (f.date_to IS NULL OR c.date_publication <= f.date_to)
GROUP BY f.filter_id

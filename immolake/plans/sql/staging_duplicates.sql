-- Repeated ids (raw text) and verbatim repeats of whole records.
WITH ids AS (SELECT annonce_id, count(*) AS n FROM annonces_raw WHERE annonce_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
rec AS (SELECT count(*) AS n FROM annonces_raw
  GROUP BY annonce_id, date_publication, titre, ville, quartier, type_bien, "transaction", prix, surface,
           nb_chambres, nb_salles_bain, etage, annee_construction, date_extraction, src_file, src_line
  HAVING count(*) > 1)
SELECT (SELECT count(*) FROM ids) AS repeated_ids,
       (SELECT coalesce(sum(n), 0) FROM ids) AS rows_of_repeated_ids,
       (SELECT coalesce(sum(n - 1), 0) FROM rec) AS exact_repeats

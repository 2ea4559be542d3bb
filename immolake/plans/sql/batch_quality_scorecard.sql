-- Per extraction: staged rows, new ids, rows kept by cleaning, share rejected.
WITH t AS (
  SELECT date_extraction,
         CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS id,
         CASE WHEN prix IN ('[null]', 'nan') THEN NULL ELSE prix END AS prix,
         CASE WHEN surface IN ('[null]', 'nan') THEN NULL ELSE surface END AS surface,
         row_number() OVER (PARTITION BY CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END
                            ORDER BY date_extraction, src_file, src_line) AS rn
  FROM annonces_raw
),
p AS (
  SELECT date_extraction, id, rn,
    CASE WHEN regexp_matches(prix, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(prix) AS DOUBLE) END AS p,
    CASE WHEN regexp_matches(surface, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(surface) AS DOUBLE) END AS s
  FROM t
)
SELECT date_extraction, count(*) AS staged_rows,
       count(*) FILTER (WHERE rn = 1 AND id IS NOT NULL) AS new_ids,
       count(*) FILTER (WHERE rn = 1 AND id IS NOT NULL AND p >= 1000 AND s >= 10 AND s <= 5000) AS clean_rows,
       (count(*) - count(*) FILTER (WHERE rn = 1 AND id IS NOT NULL AND p >= 1000 AND s >= 10 AND s <= 5000))
         / CAST(count(*) AS DOUBLE) AS reject_share
FROM p GROUP BY date_extraction

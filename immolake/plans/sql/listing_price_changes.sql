-- Asking-price changes between successive extractions of a listing id.
WITH r AS (
  SELECT CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS annonce_id,
         date_extraction, src_file, src_line,
         CASE WHEN regexp_matches(prix, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(prix) AS DOUBLE) END AS price
  FROM annonces_raw
),
e AS (
  SELECT annonce_id, date_extraction, arg_max(price, (src_file, src_line)) AS new_price
  FROM r WHERE annonce_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
),
l AS (SELECT *, lag(new_price) OVER (PARTITION BY annonce_id ORDER BY date_extraction) AS old_price FROM e)
SELECT annonce_id, date_extraction, old_price, new_price,
       CASE WHEN old_price <> 0 THEN new_price / old_price - 1 END AS change
FROM l WHERE old_price IS NOT NULL AND old_price <> new_price

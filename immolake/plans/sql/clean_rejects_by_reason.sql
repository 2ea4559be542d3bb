-- Every staged row's outcome: later copy, first failed rule, or kept.
WITH t AS (
  SELECT CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS id,
         CASE WHEN prix IN ('[null]', 'nan') THEN NULL ELSE prix END AS prix,
         CASE WHEN surface IN ('[null]', 'nan') THEN NULL ELSE surface END AS surface,
         row_number() OVER (PARTITION BY CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END
                            ORDER BY date_extraction, src_file, src_line) AS rn
  FROM annonces_raw
),
p AS (
  SELECT id, rn,
    CASE WHEN regexp_matches(prix, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(prix) AS DOUBLE) END AS p,
    CASE WHEN regexp_matches(surface, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(surface) AS DOUBLE) END AS s
  FROM t
),
r AS (
  SELECT CASE WHEN rn > 1 THEN 'later_copy' WHEN id IS NULL THEN 'missing_id' WHEN p IS NULL THEN 'missing_price'
              WHEN s IS NULL THEN 'missing_surface' WHEN p < 1000 THEN 'price_below_1000'
              WHEN s < 10 OR s > 5000 THEN 'surface_out_of_range' ELSE 'kept' END AS reason
  FROM p
),
allr AS (SELECT unnest(['later_copy', 'missing_id', 'missing_price', 'missing_surface', 'price_below_1000',
                        'surface_out_of_range', 'kept']) AS reason)
SELECT a.reason, count(r.reason) AS rows FROM allr a LEFT JOIN r ON r.reason = a.reason GROUP BY a.reason

-- First delivered record of every listing id; '[null]' and 'nan' ids are NULL and form one group.
SELECT annonce_id, src_file, src_line, date_extraction, prix FROM (
  SELECT CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END AS annonce_id,
         src_file, src_line, date_extraction, prix,
         row_number() OVER (PARTITION BY CASE WHEN annonce_id IN ('[null]', 'nan') THEN NULL ELSE annonce_id END
                            ORDER BY date_extraction, src_file, src_line) AS rn
  FROM annonces_raw
) WHERE rn = 1

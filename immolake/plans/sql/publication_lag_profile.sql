-- Per extraction: unreadable, future and late publication dates.
WITH d AS (
  SELECT date_extraction, CAST(date_extraction AS DATE) AS x,
         CASE WHEN regexp_matches(date_publication, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(date_publication, '%Y-%m-%d') AS DATE) END AS p
  FROM annonces_raw
)
SELECT date_extraction, count(*) AS rows, count(*) FILTER (WHERE p IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE p > x) AS future_dates, count(*) FILTER (WHERE x - p > 30) AS late_rows
FROM d GROUP BY date_extraction

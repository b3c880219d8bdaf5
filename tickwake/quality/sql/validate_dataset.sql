-- uses: full_dataset
SELECT count(*) AS row_count, count(DISTINCT event_id) AS events,
       count(DISTINCT metric_id) AS metrics,
       count(*) - count(*) FILTER (metric_type IN ('revenue', 'eps', 'operating_margin'))
           AS unknown_type_rows,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN unknown_type_rows > 0 THEN 'unknown_metric_type' END AS failure,
       failure IS NULL AS passed
FROM full_dataset

-- uses: full_dataset
SELECT ticker, sector, count(DISTINCT event_id) AS events,
       max(announcement_date) AS last_announcement,
       count(DISTINCT metric_id) FILTER (revision_type = 'raised') AS raised,
       count(DISTINCT metric_id) FILTER (revision_type = 'lowered') AS lowered,
       (avg(abnormal_return) FILTER (window_days = 1 AND revision_type = 'raised'))::DOUBLE
           AS avg_after_raise,
       (avg(abnormal_return) FILTER (window_days = 1 AND revision_type = 'lowered'))::DOUBLE
           AS avg_after_cut,
       CASE WHEN sector IS NOT NULL
            THEN rank() OVER (PARTITION BY sector ORDER BY raised - lowered DESC)::INT
       END AS sector_rank
FROM full_dataset
GROUP BY ticker, sector

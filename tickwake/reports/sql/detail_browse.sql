-- uses: report_data_tab
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY pct_change DESC NULLS LAST, ticker, sector NULLS LAST, announcement_date,
                    metric_type, revision_type NULLS LAST, abnormal_return, window_days
       ) AS position,
       ceil(position / 25)::BIGINT AS page,
       ceil(count(*) OVER (PARTITION BY request_id) / 25)::BIGINT AS pages,
       * EXCLUDE (request_id)
FROM report_data_tab
WHERE window_days >= 3 AND abnormal_return < 0

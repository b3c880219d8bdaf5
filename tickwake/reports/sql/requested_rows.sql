-- Each request with the dataset rows that its sector and revision filters keep.
-- uses: detail_source
SELECT r.request_id, r.tab, nullif(r.metric_type, '') AS chosen_metric,
       coalesce(r.window_days, 1) AS chosen_window, d.*
FROM report_requests r
JOIN detail_source d
  ON (coalesce(len(r.sectors), 0) = 0 OR list_contains(r.sectors, d.sector))
 AND (coalesce(r.revision_type, '') IN ('', 'all') OR r.revision_type = d.revision_type)

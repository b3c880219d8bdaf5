-- The reactions tab for a request without filters.
WITH report_requests AS (
    SELECT 1 AS request_id, 'reactions' AS tab, []::TEXT[] AS sectors,
           '' AS metric_type, 1 AS window_days, 'all' AS revision_type
)
SELECT * EXCLUDE (request_id) FROM ({report_reactions_tab})

-- uses: arriving_metrics
WITH guidance_metrics AS (
    FROM arriving_metrics
)
SELECT a.message_id, a.figure_no, a.company_id, a.announcement_date, a.metric_type,
       n.revision_type, n.pct_change, n.abs_change, n.overflow
FROM arriving_metrics a
JOIN ({normalize_metrics}) n ON n.metric_id = a.id

-- uses: accepted_figures
SELECT m.* REPLACE (
    coalesce(a.prior_value, m.prior_value) AS prior_value,
    coalesce(a.new_value, m.new_value) AS new_value,
    coalesce(a.revision_type, m.revision_type) AS revision_type,
    coalesce(a.pct_change, m.pct_change) AS pct_change,
    coalesce(a.abs_change, m.abs_change) AS abs_change
)
FROM guidance_metrics m
LEFT JOIN accepted_figures a ON a.metric_id = m.id

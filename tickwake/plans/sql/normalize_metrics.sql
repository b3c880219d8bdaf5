-- uses: derived_values
SELECT m.id AS metric_id, m.event_id, m.metric_type, d.prior_value, d.new_value,
       coalesce(m.revision_type, d.revision_type) AS revision_type,
       coalesce(m.pct_change, d.pct_change) AS pct_change,
       coalesce(m.abs_change, d.abs_change) AS abs_change,
       m.unit,
       (m.pct_change IS NULL AND d.pct_too_large)
           OR (m.abs_change IS NULL AND d.change_too_large) AS overflow
FROM guidance_metrics m
JOIN derived_values d ON d.id = m.id

-- The updated figures in the shape of guidance_metrics.
-- uses: updated_figures
SELECT id, event_id, metric_type, prior_value, new_value, prior_low, prior_high, new_low, new_high,
       revision_type, pct_change, abs_change, unit
FROM updated_figures

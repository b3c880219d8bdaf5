-- The normalised figures that a run stores.
-- uses: announced_figures, quarantine_metrics
SELECT * FROM announced_figures WHERE metric_id NOT IN (SELECT metric_id FROM quarantine_metrics)

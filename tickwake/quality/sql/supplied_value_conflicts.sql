-- uses: derived_values
SELECT m.id AS metric_id, m.revision_type AS supplied_type, d.revision_type AS derived_type,
       m.pct_change AS supplied_pct, d.pct_change AS derived_pct,
       m.abs_change AS supplied_abs, d.abs_change AS derived_abs
FROM guidance_metrics m
JOIN derived_values d USING (id)
WHERE m.revision_type NOT IN (d.revision_type, 'initiated', 'withdrawn')
   OR m.pct_change <> d.pct_change
   OR m.abs_change <> d.abs_change

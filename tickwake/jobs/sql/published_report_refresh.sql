-- The reports of the loaded figures, beside those with the updated tables standing in.
-- uses: updated_companies, updated_figures, updated_events, updated_metrics, updated_bars
WITH earlier AS (
    WITH guidance_metrics AS (
        FROM updated_metrics WHERE id IN (SELECT id FROM updated_figures WHERE origin = 'loaded')
    )
    FROM ({published_values})
), later AS (
    WITH companies AS (FROM updated_companies), guidance_events AS (FROM updated_events),
         guidance_metrics AS (FROM updated_metrics), price_history AS (FROM updated_bars)
    FROM ({published_values})
)
SELECT report, item, earlier.value AS value_before, later.value AS value_after
FROM earlier
FULL JOIN later USING (report, item)

-- Four reports, with the updated tables standing in for the supplied ones.
-- uses: updated_companies, updated_events, updated_metrics, updated_bars
WITH companies AS (FROM updated_companies), guidance_events AS (FROM updated_events),
     guidance_metrics AS (FROM updated_metrics), price_history AS (FROM updated_bars)
FROM ({report_items})

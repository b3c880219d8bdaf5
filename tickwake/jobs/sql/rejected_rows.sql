-- The source rows that a load refuses, for their own fault or their parent's.
-- uses: constraint_violations
WITH faulty AS (
    SELECT DISTINCT table_name, row_id FROM constraint_violations WHERE rule <> 'repeated_bar'
), bad_companies AS (
    SELECT row_id FROM faulty WHERE table_name = 'companies'
), bad_events AS (
    SELECT row_id FROM faulty WHERE table_name = 'guidance_events'
    UNION SELECT id FROM guidance_events WHERE company_id IN (FROM bad_companies)
)
SELECT * FROM faulty
UNION SELECT 'guidance_events', row_id FROM bad_events
UNION SELECT 'price_history', id FROM price_history WHERE company_id IN (FROM bad_companies)
UNION SELECT 'guidance_metrics', id FROM guidance_metrics WHERE event_id IN (FROM bad_events)
UNION SELECT 'source_documents', id FROM source_documents WHERE event_id IN (FROM bad_events)

-- uses: sent_figures
SELECT message_id, 'missing_value' AS rule
FROM announcement_inbox WHERE ticker IS NULL OR announcement_date IS NULL
UNION SELECT message_id, 'missing_value' FROM sent_figures WHERE metric_type IS NULL
UNION SELECT message_id, 'unknown_company'
FROM announcement_inbox WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies)
UNION SELECT message_id, 'bad_category'
FROM announcement_inbox
WHERE source_type NOT IN ('earnings_call', 'press_release', '8-K', 'investor_day', 'other')
UNION SELECT message_id, 'bad_category'
FROM sent_figures
WHERE metric_type NOT IN ('revenue', 'eps', 'operating_margin')
   OR revision_type NOT IN ('raised', 'lowered', 'reaffirmed', 'initiated', 'withdrawn')
UNION SELECT message_id, 'too_long' FROM sent_figures WHERE length(unit) > 20
UNION SELECT message_id, 'too_long'
FROM (SELECT message_id, unnest(filings) AS filing FROM announcement_inbox)
WHERE length(filing.doc_type) > 50

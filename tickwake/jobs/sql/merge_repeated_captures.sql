WITH captures AS (
    SELECT *, min(id) OVER (
        PARTITION BY company_id, announcement_date, fiscal_year, fiscal_quarter
    ) AS survivor
    FROM guidance_events
), figures AS (
    SELECT survivor, count(*) AS supplied, count(DISTINCT (
        metric_type, prior_value, new_value, prior_low, prior_high, new_low, new_high,
        revision_type, pct_change, abs_change, unit
    )) AS kept
    FROM captures c JOIN guidance_metrics m ON m.event_id = c.id
    GROUP BY survivor
), filings AS (
    SELECT survivor, count(*) AS supplied, count(DISTINCT (survivor, doc_type, url)) AS kept
    FROM captures c JOIN source_documents d ON d.event_id = c.id
    GROUP BY survivor
)
SELECT survivor AS event_id,
       any_value(source_type ORDER BY id) AS source_type,
       any_value(source_url ORDER BY id) AS source_url,
       any_value(filing_timestamp ORDER BY id) AS filing_timestamp,
       count(*) AS captures,
       coalesce(max(m.kept), 0) AS metrics, coalesce(max(d.kept), 0) AS documents,
       coalesce(max(m.supplied - m.kept), 0) AS metrics_removed,
       coalesce(max(d.supplied - d.kept), 0) AS documents_removed
FROM captures
LEFT JOIN figures m USING (survivor)
LEFT JOIN filings d USING (survivor)
GROUP BY survivor

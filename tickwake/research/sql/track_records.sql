-- The examples that the raise forecast scores, without the forecast itself.
-- uses: announced_figures
WITH examples AS (
    SELECT *, revision_type = 'raised' AS was_raised
    FROM announced_figures
    WHERE revision_type IN ('raised', 'lowered', 'reaffirmed')
)
SELECT e.metric_id, e.was_raised, count(p.metric_id) AS earlier_count,
       count(*) FILTER (p.was_raised) AS earlier_raised
FROM examples e
LEFT JOIN examples p ON p.company_id = e.company_id AND p.announcement_date < e.announcement_date
WHERE e.announcement_date >= DATE '2024-07-01'
GROUP BY ALL

-- uses: announced_figures
WITH monthly AS (
    SELECT c.sector, date_trunc('month', f.announcement_date) AS month, count(*) AS metrics,
           count(*) FILTER (revision_type = 'raised') AS raised,
           count(*) FILTER (revision_type = 'lowered') AS lowered
    FROM announced_figures f
    JOIN companies c ON c.id = f.company_id
    WHERE f.revision_type IS NOT NULL
    GROUP BY ALL
)
SELECT m.sector, strftime(m.month, '%Y-%m') AS month, m.metrics, m.raised, m.lowered,
       (m.raised - m.lowered) / m.metrics AS breadth,
       sum(r.raised - r.lowered) / sum(r.metrics) AS breadth_3m
FROM monthly m
JOIN monthly r ON r.sector = m.sector AND r.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
GROUP BY ALL

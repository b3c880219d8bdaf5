-- uses: requested_rows
WITH totals AS (
    SELECT request_id, count(*) AS kept_rows,
           bool_or(CASE tab
               WHEN 'revisions' THEN metric_type = coalesce(chosen_metric, 'revenue')
                   AND window_days = chosen_window AND pct_change + abnormal_return IS NOT NULL
               WHEN 'reactions' THEN metric_type = coalesce(chosen_metric, metric_type)
                   AND abnormal_return IS NOT NULL
               WHEN 'sectors' THEN window_days = chosen_window AND sector IS NOT NULL
               ELSE true
           END) AS drawn,
           count(DISTINCT event_id) AS events, count(DISTINCT ticker) AS companies,
           count(DISTINCT metric_id) FILTER (revision_type = 'raised') * 1000
               / count(DISTINCT metric_id) AS raised_tenths,
           (sum(abnormal_return) FILTER (window_days = 1) * 1000000)::HUGEINT
               / (count(abnormal_return) FILTER (window_days = 1) * 10000) AS mean_hundredths
    FROM requested_rows
    GROUP BY request_id
), cards AS (
    SELECT request_id, 'overview' AS tab,
           format('{:,}', events) AS events_card, format('{:,}', companies) AS companies_card,
           printf('%.1f%%', round_even(raised_tenths, 0) / 10) AS raised_card,
           coalesce(if(mean_hundredths < 0, '-', '')
                    || printf('%.2f%%', round_even(abs(mean_hundredths), 0) / 100), 'N/A')
               AS day1_card
    FROM totals
)
SELECT request_id, coalesce(kept_rows, 0) AS kept_rows,
       CASE WHEN totals.kept_rows IS NULL THEN 'no_rows'
            WHEN coalesce(tab, '') NOT IN ('overview', 'revisions', 'reactions', 'sectors', 'data')
                THEN 'unknown_tab'
            WHEN drawn THEN 'ok' ELSE 'empty_chart' END AS status,
       CASE status WHEN 'no_rows' THEN 'No data matches the current filters.'
                   WHEN 'unknown_tab' THEN 'Unknown tab' END AS message,
       events_card, companies_card, raised_card, day1_card
FROM report_requests
LEFT JOIN totals USING (request_id)
LEFT JOIN cards USING (request_id, tab)

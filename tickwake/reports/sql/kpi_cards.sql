-- Both percentages are rounded half to even as whole numbers of their last place.
-- uses: full_dataset
WITH totals AS (
    SELECT count(DISTINCT event_id) AS events, count(DISTINCT ticker) AS companies,
           count(DISTINCT metric_id) FILTER (revision_type = 'raised') * 1000
               / greatest(count(DISTINCT metric_id), 1) AS raised_tenths,
           (sum(abnormal_return) FILTER (window_days = 1) * 1000000)::HUGEINT
               / (count(abnormal_return) FILTER (window_days = 1) * 10000) AS mean_hundredths
    FROM full_dataset
)
SELECT unnest([1, 2, 3, 4]) AS position,
       unnest(['Total Events', 'Companies', '% Raised', 'Avg Day-1 Abnormal Return']) AS label,
       unnest([
           format('{:,}', events),
           format('{:,}', companies),
           printf('%.1f%%', round_even(raised_tenths, 0) / 10),
           coalesce(if(mean_hundredths < 0, '-', '')
                    || printf('%.2f%%', round_even(abs(mean_hundredths), 0) / 100), 'N/A')
       ]) AS value
FROM totals

-- The box plots of both tabs that show one. In millionths, quartiles and fences are exact doubles.
-- uses: requested_rows
WITH points AS (
    SELECT request_id, tab, window_days, (abnormal_return * 1000000)::BIGINT AS x,
           quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY request_id, window_days) AS q
    FROM requested_rows
    WHERE abnormal_return IS NOT NULL
      AND (tab = 'revisions' OR tab = 'reactions' AND coalesce(chosen_metric = metric_type, true))
), fenced AS (
    SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM points
)
SELECT request_id, tab, window_days, count(*) AS n, min(x) / 1e6 AS minimum,
       q[1] / 1e6 AS q1, q[2] / 1e6 AS median, q[3] / 1e6 AS q3, max(x) / 1e6 AS maximum,
       min(x) FILTER (inside) / 1e6 AS whisker_low, max(x) FILTER (inside) / 1e6 AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY request_id, tab, window_days, q

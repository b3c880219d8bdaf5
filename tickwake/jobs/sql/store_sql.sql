-- uses: event_states, updated_companies, updated_bars, rejected_rows
WITH announced AS (
    SELECT ticker, count(*) AS events, sum(metrics)::BIGINT AS metrics,
           sum(documents)::BIGINT AS documents, sum(windows)::BIGINT AS windows,
           list_avg(flatten(list(coalesce(day_one_returns, []))))::DOUBLE AS avg_abnormal
    FROM event_states
    GROUP BY ticker
), index_days AS (
    SELECT trade_date
    FROM benchmark_history
    ANTI JOIN rejected_rows ON table_name = 'benchmark_history' AND row_id = id
    WHERE index_name = 'SPY'
), traded AS (
    SELECT company_id AS id, count(*) AS bars, last(close ORDER BY trade_date) AS last_close,
           count(*) FILTER (trade_date NOT IN (FROM index_days)) AS unmatched
    FROM updated_bars
    GROUP BY company_id
)
SELECT ticker, sector, coalesce(events, 0) AS events, coalesce(metrics, 0) AS metrics,
       coalesce(documents, 0) AS documents, coalesce(windows, 0) AS windows, avg_abnormal,
       coalesce(bars, 0) AS bars, last_close, coalesce(unmatched, 0) AS bars_without_benchmark
FROM updated_companies
LEFT JOIN announced USING (ticker)
LEFT JOIN traded USING (id)

-- The second study reads the merged bars in place of the stored ones.
-- uses: event_windows, price_file_upsert
WITH price_history AS (
    SELECT row_number() OVER (ORDER BY company_id, trade_date) AS id, * FROM price_file_upsert
)
SELECT metric_id, window_days,
       CASE WHEN o.metric_id IS NULL THEN 'inserted'
            WHEN n.metric_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       o.stock_return AS old_stock_return, o.abnormal_return AS old_abnormal_return,
       n.stock_return, n.abnormal_return
FROM event_windows o
FULL JOIN ({event_windows}) n USING (metric_id, window_days)
WHERE (o.metric_id, o.stock_return, o.benchmark_return, o.abnormal_return)
      IS DISTINCT FROM (n.metric_id, n.stock_return, n.benchmark_return, n.abnormal_return)

-- The current bars by month. A tidy store holds just these in its months, each of them once.
-- uses: rejected_rows, updated_companies
WITH loaded_bars AS (
    FROM price_history ANTI JOIN rejected_rows ON table_name = 'price_history' AND row_id = id
)
SELECT date_trunc('month', trade_date)::DATE AS month, count(*) AS bars,
       count(DISTINCT company_id) AS companies, max(trade_date) AS last_day,
       sum(close)::DECIMAL(22, 4) AS close_sum
FROM (
    WITH companies AS (FROM updated_companies), price_history AS (FROM loaded_bars)
    FROM ({price_file_upsert})
)
GROUP BY ALL

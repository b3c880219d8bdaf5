SELECT company_id, trade_date, close, count(*) OVER bar AS versions,
       count(DISTINCT close) OVER bar > 1 AS conflicting, close <= 0 AS bad_close,
       coalesce(close > high, false) OR coalesce(close < low, false) AS out_of_range
FROM price_history
WINDOW bar AS (PARTITION BY company_id, trade_date)
QUALIFY id = max(id) OVER bar AND (conflicting OR bad_close OR out_of_range)

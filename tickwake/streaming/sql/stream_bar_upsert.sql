SELECT company_id, trade_date, id AS bar_id, close, volume, adj_close, count(*) OVER bar AS versions
FROM price_history
WINDOW bar AS (PARTITION BY company_id, trade_date)
QUALIFY id = max(id) OVER bar

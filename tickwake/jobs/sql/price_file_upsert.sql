-- uses: screened_lines, price_bars
WITH winners AS (
    SELECT company_id, try_cast(f[2] AS DATE) AS trade_date,
           try_cast(f[3] AS DECIMAL(12, 4)) AS open, try_cast(f[4] AS DECIMAL(12, 4)) AS high,
           try_cast(f[5] AS DECIMAL(12, 4)) AS low, try_cast(f[6] AS DECIMAL(12, 4)) AS close,
           try_cast(f[7] AS BIGINT) AS volume, try_cast(f[8] AS DECIMAL(12, 4)) AS adj_close
    FROM screened_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, f[2] ORDER BY sent_at DESC, message_id DESC
    ) = 1
)
SELECT w.*, CASE WHEN b.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM winners w
LEFT JOIN price_bars b USING (company_id, trade_date)
UNION ALL
SELECT company_id, trade_date, open, high, low, close, volume, adj_close, 'kept'
FROM price_bars
ANTI JOIN winners USING (company_id, trade_date)

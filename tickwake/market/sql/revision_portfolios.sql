-- uses: announced_figures, price_bars, index_bars
WITH signals AS (
    SELECT f.revision_type AS side, f.company_id, f.announcement_date, min(b.bar_no) AS anchor_no
    FROM (SELECT DISTINCT revision_type, company_id, announcement_date FROM announced_figures) f
    JOIN price_bars b ON b.company_id = f.company_id AND b.trade_date >= f.announcement_date
    WHERE f.revision_type IN ('raised', 'lowered')
    GROUP BY ALL
), held AS (
    SELECT DISTINCT s.side, b.company_id, b.trade_date, (b.close - p.close) * 100 / p.close AS move
    FROM signals s
    JOIN price_bars b
      ON b.company_id = s.company_id AND b.bar_no BETWEEN s.anchor_no + 1 AND s.anchor_no + 20
    JOIN price_bars p ON p.company_id = b.company_id AND p.bar_no = b.bar_no - 1
    WHERE b.trade_date <= s.announcement_date + 34 AND least(b.close, p.close) > 0.0001
), days AS (
    SELECT side, trade_date, count(*) AS companies, avg(move) AS portfolio_return
    FROM held GROUP BY ALL
), market AS (
    SELECT b.trade_date, (b.close - p.close) * 100 / p.close AS benchmark_return
    FROM index_bars b JOIN index_bars p ON p.index_name = b.index_name AND p.bar_no = b.bar_no - 1
    WHERE b.index_name = 'SPY' AND least(b.close, p.close) > 0.0001
)
SELECT days.*, benchmark_return,
       100 * product(1 + portfolio_return / 100) OVER (PARTITION BY side ORDER BY trade_date)
           AS level
FROM days LEFT JOIN market USING (trade_date)

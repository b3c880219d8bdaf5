-- uses: event_day_one
WITH ranked AS (
    SELECT *, 'best' AS side,
           row_number() OVER (PARTITION BY sector ORDER BY abnormal_return DESC, event_id) AS place
    FROM event_day_one
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY sector ORDER BY abnormal_return, event_id)
    FROM event_day_one
)
SELECT sector, side, place::INT AS position, event_id, ticker, announcement_date, abnormal_return
FROM ranked
WHERE place <= 10

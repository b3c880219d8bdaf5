-- Each announcement's returns, rounded half away from zero in whole millionths of a percent.
-- uses: window_prices
WITH fractions AS (
    SELECT *, p1 - p0 AS s, b1 - b0 AS b, p1 * b0 - b1 * p0 AS a, p0 * b0 AS a0
    FROM window_prices
    WHERE window_days IN (0, 1, 3, 5, 20)
), millionths AS (
    SELECT event_id, window_days,
           sign(s) * sign(p0) * ((abs(s) * 200000000 + abs(p0)) // (2 * abs(p0))) AS stock,
           sign(b) * sign(b0) * ((abs(b) * 200000000 + abs(b0)) // (2 * abs(b0))) AS benchmark,
           sign(a) * sign(a0) * ((abs(a) * 200000000 + abs(a0)) // (2 * abs(a0))) AS abnormal
    FROM fractions
)
SELECT event_id, window_days,
       stock::DECIMAL(30, 0) * 0.000001 AS stock_return,
       benchmark::DECIMAL(30, 0) * 0.000001 AS benchmark_return,
       abnormal::DECIMAL(30, 0) * 0.000001 AS abnormal_return
FROM millionths

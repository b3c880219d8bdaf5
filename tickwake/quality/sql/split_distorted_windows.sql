-- uses: stock_returns
SELECT *, round(stock_return - adjusted_return, 9) AS distortion
FROM stock_returns
WHERE abs(distortion) > 5

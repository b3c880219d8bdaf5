-- The bars after the price inbox, whose tickers are looked up among the merged companies.
-- uses: updated_companies
WITH companies AS (FROM updated_companies)
SELECT row_number() OVER (ORDER BY company_id, trade_date) AS id, * FROM ({price_file_upsert})

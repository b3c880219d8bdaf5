-- The loaded companies merged with their inbox. New ones get ids that no supplied row refers to.
-- uses: rejected_rows
WITH loaded AS (
    FROM companies ANTI JOIN rejected_rows ON table_name = 'companies' AND row_id = id
)
SELECT * REPLACE (coalesce(id, (1::BIGINT << 60) + row_number() OVER (ORDER BY ticker)) AS id)
FROM (WITH companies AS (FROM loaded) FROM ({merged_companies}))

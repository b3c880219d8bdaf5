-- Each distinct vendor line with its fields f, and its first fault if it has one.
WITH lines AS (
    SELECT DISTINCT *, string_split(raw_line, ',') AS f FROM price_inbox
)
SELECT l.*, c.id AS company_id,
       CASE WHEN len(f) IS DISTINCT FROM 8 THEN 'field_count'
            WHEN '' IN (f[1], f[2], f[6]) THEN 'missing_value'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}')
                 OR try_cast(f[2] AS DATE)::VARCHAR IS DISTINCT FROM f[2] THEN 'bad_date'
            WHEN NOT regexp_full_match(concat_ws(',', f[3], f[4], f[5], f[6], f[8], f[7]),
                                       '((-?\d{1,8}(\.\d{1,4})?)?,){5}\d{0,18}') THEN 'bad_number'
            WHEN c.id IS NULL THEN 'unknown_company' END AS reason
FROM lines l
LEFT JOIN companies c ON c.ticker = f[1]

-- uses: full_dataset
SELECT 'sector' AS kind, sector AS value, row_number() OVER (ORDER BY sector)::INT AS position,
       sector AS label
FROM full_dataset WHERE sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'metric_type', metric_type, row_number() OVER (ORDER BY metric_type)::INT,
       array_to_string([
           upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(metric_type, '[ _]')
       ], ' ')
FROM full_dataset GROUP BY metric_type
UNION ALL
SELECT 'window_days', window_days::TEXT, row_number() OVER (ORDER BY window_days)::INT,
       'Day ' || window_days
FROM full_dataset WHERE window_days IS NOT NULL GROUP BY window_days

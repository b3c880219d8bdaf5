-- uses: requested_rows
WITH means AS (
    SELECT request_id, sector, avg(abnormal_return)::DOUBLE AS avg_abnormal,
           (sum(abnormal_return) * 1000000)::HUGEINT
               / (count(abnormal_return) * 10000) AS hundredths
    FROM requested_rows
    WHERE tab = 'sectors' AND window_days = chosen_window AND sector IS NOT NULL
    GROUP BY request_id, sector
)
SELECT request_id, sector, avg_abnormal, coalesce(avg_abnormal >= 0, false) AS non_negative,
       row_number() OVER (
           PARTITION BY request_id ORDER BY hundredths DESC NULLS LAST, sector
       )::INT AS position,
       coalesce(if(hundredths < 0, '-', '')
                || printf('%.2f%%', round_even(abs(hundredths), 0) / 100), 'N/A') AS label
FROM means

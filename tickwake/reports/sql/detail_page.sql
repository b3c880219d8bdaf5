-- uses: detail_table
SELECT row_number() OVER (
           ORDER BY abnormal_return DESC NULLS LAST, ticker, sector NULLS LAST, announcement_date,
                    metric_type, revision_type NULLS LAST, pct_change NULLS LAST,
                    window_days NULLS LAST
       ) AS position, *
FROM detail_table
QUALIFY position BETWEEN 51 AND 75

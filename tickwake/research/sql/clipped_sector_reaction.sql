-- Each step holds a sector's remaining values, in millionths, as a list.
-- uses: full_dataset
WITH RECURSIVE steps (sector, passes, remaining) AS (
    SELECT sector, 0, list((abnormal_return * 1000000)::HUGEINT)
    FROM full_dataset
    WHERE window_days = 1 AND sector IS NOT NULL AND abnormal_return IS NOT NULL
    GROUP BY sector
    UNION ALL
    SELECT sector, passes + 1, within
    FROM (
        SELECT *, [
            x FOR x IN remaining
            IF (n * x - total) * (n * x - total) * (n - 1) <= 9 * n * (n * squares - total * total)
        ] AS within
        FROM (
            SELECT *, len(remaining) AS n, list_sum(remaining) AS total,
                   list_sum([x * x FOR x IN remaining]) AS squares
            FROM steps
        )
    )
    WHERE len(within) < n
), ends AS (
    SELECT sector, max(passes) AS passes, max(len(remaining)) AS supplied,
           arg_max(remaining, passes) AS final
    FROM steps
    GROUP BY sector
)
SELECT sector, len(final) AS kept, supplied - len(final) AS removed, passes AS rounds,
       list_avg(final) / 1e6 AS avg_abnormal, list_stddev_samp(final) / 1e6 AS std
FROM ends

-- uses: full_dataset
WITH events AS (
    SELECT event_id, source_type, window_days, abnormal_return, list(revision_type) AS types
    FROM full_dataset
    WHERE window_days IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN list_has_all(types, ['raised', 'lowered']) THEN 'mixed'
            WHEN list_contains(types, 'raised') THEN 'up'
            WHEN list_contains(types, 'lowered') THEN 'down' ELSE 'neutral' END AS signal,
       source_type, window_days, count(*) AS events,
       count(abnormal_return) AS n, avg(abnormal_return)::DOUBLE AS avg_abnormal
FROM events
GROUP BY ALL

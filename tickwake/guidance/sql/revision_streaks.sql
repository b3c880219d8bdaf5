-- Within a run, a row's place in its series and its place among its like rise together.
-- uses: announced_figures
WITH placed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY company_id, metric_type ORDER BY announcement_date, metric_id
           ) AS place,
           row_number() OVER (
               PARTITION BY company_id, metric_type, revision_type
               ORDER BY announcement_date, metric_id
           ) AS like_place
    FROM announced_figures
    WHERE revision_type IS NOT NULL
)
SELECT company_id, metric_type,
       row_number() OVER (PARTITION BY company_id, metric_type ORDER BY min(place)) AS streak_no,
       revision_type, count(*) AS metrics,
       min(announcement_date) AS first_date, max(announcement_date) AS last_date
FROM placed
GROUP BY company_id, metric_type, revision_type, place - like_place

-- What each figure's own values imply. p and n are the prior and the new value as whole numbers
-- of half ten-thousandths, so all arithmetic is exact.
WITH levels AS (
    SELECT id,
           (coalesce(prior_value * 2, prior_low + prior_high) * 10000)::HUGEINT AS p,
           (coalesce(new_value * 2, new_low + new_high) * 10000)::HUGEINT AS n
    FROM guidance_metrics
), units AS (
    SELECT id, p, n,
           sign(p) * ((abs(p) + 1) // 2) AS prior_units,
           sign(n) * ((abs(n) + 1) // 2) AS new_units,
           sign(n - p) * ((abs(n - p) + 1) // 2) AS change_units,
           sign(n - p) * ((abs(n - p) * 2000000 + abs(p)) // nullif(2 * abs(p), 0)) AS pct_units
    FROM levels
)
SELECT id,
       (prior_units::DECIMAL(30, 0) * 0.0001)::DECIMAL(20, 4) AS prior_value,
       (new_units::DECIMAL(30, 0) * 0.0001)::DECIMAL(20, 4) AS new_value,
       CASE WHEN p IS NULL OR n IS NULL THEN NULL
            WHEN n * 1000 > p * 1005 THEN 'raised'
            WHEN n * 1000 < p * 995 THEN 'lowered'
            ELSE 'reaffirmed' END AS revision_type,
       try_cast(pct_units::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS pct_change,
       try_cast(change_units::DECIMAL(30, 0) * 0.0001 AS DECIMAL(20, 4)) AS abs_change,
       coalesce(abs(pct_units) >= 10000000000, false) AS pct_too_large,
       coalesce(abs(change_units) >= 100000000000000000000, false) AS change_too_large
FROM units

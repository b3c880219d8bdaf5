-- The wide dataset with each row's company size tier.
-- uses: full_dataset
SELECT *,
       CASE WHEN coalesce(market_cap_usd, 0) < 2000000000 THEN 1
            WHEN market_cap_usd <= 10000000000 THEN 2
            WHEN market_cap_usd <= 200000000000 THEN 3 ELSE 4 END AS tier_order,
       ['Small-cap (<$2B)', 'Mid-cap ($2-10B)', 'Large-cap ($10-200B)', 'Mega-cap (>$200B)']
           [tier_order] AS cap_tier
FROM full_dataset

-- The rows of four reports under common columns.
-- uses: sector_reaction, reaction_by_magnitude, market_cap_reaction, filter_options
SELECT 'sector_reaction' AS report, sector AS item, position, n, avg_abnormal, median, std
FROM sector_reaction
UNION ALL BY NAME
SELECT 'reaction_by_magnitude' AS report, bucket::TEXT AS item, bucket AS position, n,
       avg_abnormal, bucket_low, bucket_high
FROM reaction_by_magnitude
UNION ALL BY NAME
SELECT 'market_cap_reaction' AS report, cap_tier AS item, tier_order AS position, n, avg_abnormal
FROM market_cap_reaction
UNION ALL BY NAME
SELECT 'options_' || kind AS report, value AS item, position FROM filter_options

-- uses: full_dataset
WITH cells AS (
    SELECT sector, revision_type, avg(abnormal_return)::DOUBLE AS mean
    FROM full_dataset
    WHERE window_days = 1 AND sector IS NOT NULL AND revision_type IS NOT NULL
    GROUP BY ALL
), sectors AS (
    SELECT sector, map_from_entries(list((revision_type, mean))) AS means FROM cells GROUP BY sector
)
SELECT sector,
       if(map_contains(means, 'raised'), means['raised'], 0) AS raised,
       if(map_contains(means, 'lowered'), means['lowered'], 0) AS lowered,
       if(map_contains(means, 'reaffirmed'), means['reaffirmed'], 0) AS reaffirmed,
       if(map_contains(means, 'initiated'), means['initiated'], 0) AS initiated,
       if(map_contains(means, 'withdrawn'), means['withdrawn'], 0) AS withdrawn
FROM sectors

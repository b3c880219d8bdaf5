-- uses: sector_reaction
SELECT sector, n, avg_abnormal, std FROM sector_reaction

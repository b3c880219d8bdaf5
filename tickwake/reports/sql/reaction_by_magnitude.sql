-- uses: magnitude_buckets
SELECT bucket, bucket_low, bucket_high,
       avg(abnormal_return)::DOUBLE AS avg_abnormal, count(abnormal_return) AS n
FROM magnitude_buckets
GROUP BY ALL

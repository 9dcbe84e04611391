-- uses: bucketed_scores
SELECT bucket, count(*) AS row_count FROM bucketed_scores GROUP BY bucket

-- uses: bronze_verdicts
SELECT *, CAST(sum(rows_written) OVER (PARTITION BY table_name ORDER BY interval_start) AS BIGINT)
    AS rows_so_far
FROM (
    SELECT table_name, time_bucket(INTERVAL 10 SECOND, logged_at) AS interval_start,
        count(*) FILTER (WHERE is_written) AS rows_written,
        count(*) FILTER (WHERE NOT is_written) AS rows_rejected
    FROM bronze_verdicts
    GROUP BY ALL
)

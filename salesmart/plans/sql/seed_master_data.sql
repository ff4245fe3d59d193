-- uses: csv_rows
WITH judged AS (
    SELECT dataset, record_id,
        CASE dataset WHEN 'geolocation' THEN CAST(record_id AS VARCHAR) ELSE texts[1] END
            AS row_key,
        coalesce(CASE dataset
            WHEN 'customers' THEN texts[2] IS NULL OR length(texts[1]) > 32 OR length(texts[2]) > 32
                OR length(texts[3]) > 10 OR length(texts[4]) > 50 OR length(texts[5]) > 2
            WHEN 'sellers' THEN length(texts[1]) > 32 OR length(texts[2]) > 10
                OR length(texts[3]) > 50 OR length(texts[4]) > 2
            WHEN 'products' THEN length(texts[1]) > 32 OR length(texts[2]) > 60
            WHEN 'geolocation'
                THEN length(texts[1]) > 10 OR length(texts[4]) > 50 OR length(texts[5]) > 2
            ELSE length(texts[1]) > 60 OR length(texts[2]) > 60
        END, false) AS refused
    FROM csv_rows
),
counted AS (
    SELECT dataset, count(record_id) AS records,
        count(DISTINCT row_key) FILTER (WHERE NOT refused) AS kept
    FROM (VALUES ('customers'), ('sellers'), ('products'), ('geolocation'),
        ('category_translation')) AS seeded(dataset)
    LEFT JOIN judged USING (dataset)
    GROUP BY dataset
)
SELECT 'bronze' AS store, dataset AS table_name, records AS rows_first_run,
    records AS rows_second_run
FROM counted
UNION ALL
SELECT 'constrained', dataset, kept, kept FROM counted

-- Valid snapshot bodies with their UTC ingestion instant and day.
SELECT file_path,
       coalesce(CAST(timezone('UTC', try_cast(ingestion_timestamp_utc AS TIMESTAMPTZ)) AS DATE),
                try_cast(regexp_extract(file_path, 'data=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS ingest_date,
       CASE WHEN regexp_matches(ingestion_timestamp_utc, '^\s*\d{4}-\d{2}-\d{2}')
            THEN timezone('UTC', try_cast(ingestion_timestamp_utc AS TIMESTAMPTZ)) END AS ingestion_timestamp_utc,
       source, CAST(len(data.l) AS INTEGER) AS n_routes
FROM position_snapshots
WHERE corrupt_record IS NULL AND data IS NOT NULL AND data.l IS NOT NULL

-- Snapshot files that cannot be loaded, with the first reason.
SELECT file_path,
       CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt'
            WHEN data IS NULL THEN 'no_data' ELSE 'no_routes' END AS reason,
       CASE WHEN corrupt_record IS NOT NULL THEN CAST(length(corrupt_record) AS INTEGER) END AS n_chars
FROM position_snapshots
WHERE corrupt_record IS NOT NULL OR data IS NULL OR data.l IS NULL

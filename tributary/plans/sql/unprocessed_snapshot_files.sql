-- Files not in the manifest of paths landed on or before 2026-06-07.
SELECT DISTINCT file_path FROM position_snapshots
WHERE file_path NOT IN (
  SELECT file_path FROM position_snapshots
  WHERE try_cast(regexp_extract(file_path, 'data=(\d{4}-\d{2}-\d{2})', 1) AS DATE) <= DATE '2026-06-07')

-- Flattened pings without a usable capture time, latitude or longitude.
WITH flat AS (
  SELECT s.file_path, r.i - 1 AS route_pos, v.j - 1 AS vehicle_pos,
         s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].ta AS ta,
         s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
  FROM position_snapshots s,
       range(1, coalesce(len(s.data.l), 0) + 1) r(i),
       range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
  WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL
), typed AS (
  SELECT *,
         CASE WHEN regexp_matches(ta, '^\s*\d{4}-\d{2}-\d{2}') THEN try_cast(ta AS TIMESTAMPTZ) END AS ts,
         try_cast(py AS DOUBLE) AS lat, try_cast(px AS DOUBLE) AS lon
  FROM flat
)
SELECT file_path, CAST(route_pos AS INTEGER) AS route_pos, CAST(vehicle_pos AS INTEGER) AS vehicle_pos,
       p, ta, px, py,
       CASE WHEN ts IS NULL THEN 'timestamp_captura'
            WHEN lat IS NULL OR isnan(lat) THEN 'latitude'
            ELSE 'longitude' END AS reason
FROM typed
WHERE ts IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon)

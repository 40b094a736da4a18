-- One untyped row per reported vehicle of the loadable snapshots.
SELECT s.file_path, CAST(r.i - 1 AS INTEGER) AS route_pos, CAST(v.j - 1 AS INTEGER) AS vehicle_pos,
       s.ingestion_timestamp_utc, s.data.hr AS hr,
       s.data.l[r.i].cl AS cl, s.data.l[r.i].c AS c, s.data.l[r.i].sl AS sl, s.data.l[r.i].qv AS qv,
       s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].a AS a, s.data.l[r.i].vs[v.j].ta AS ta,
       s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
FROM position_snapshots s,
     range(1, coalesce(len(s.data.l), 0) + 1) r(i),
     range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL

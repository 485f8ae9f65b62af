SELECT c.row_id, c.period, c.region, c.service, c.members,
  c.a, c.b, c.c, c.cb, c.d, c.ds, c.gd, c.hd, c.i1, c.i2, c.i3, c.i4, c.kb, c.kc, c.kg, c.ki, c.kj, c.kk,
  c.kl, c.km, c.ko, c.kp, c.kt, c.ku, c.s, c.sa, c.sb, c.sc, c.sd,
  c.cases, c.unit_cost, c.loaded_at, c.source_file, v.versions
FROM current_cells c
JOIN (SELECT row_id, count(*) AS versions FROM (SELECT DISTINCT * FROM obs_norm) GROUP BY row_id) v USING (row_id)

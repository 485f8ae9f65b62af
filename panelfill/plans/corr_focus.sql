WITH t AS (SELECT *, a + b + c + cb + d + ds + gd + hd + i1 + i2 + i3 + i4 + kb + kc + kg + ki + kj + kk + kl + km + ko + kp + kt + ku + s + sa + sb + sc + sd AS total FROM panel),
o AS (
  SELECT *, lag(a) OVER w AS a_lag, lag(b) OVER w AS b_lag, lag(c) OVER w AS c_lag, lag(cb) OVER w AS cb_lag, lag(d) OVER w AS d_lag, lag(ds) OVER w AS ds_lag, lag(gd) OVER w AS gd_lag, lag(hd) OVER w AS hd_lag, lag(i1) OVER w AS i1_lag, lag(i2) OVER w AS i2_lag, lag(i3) OVER w AS i3_lag, lag(i4) OVER w AS i4_lag, lag(kb) OVER w AS kb_lag, lag(kc) OVER w AS kc_lag, lag(kg) OVER w AS kg_lag, lag(ki) OVER w AS ki_lag, lag(kj) OVER w AS kj_lag, lag(kk) OVER w AS kk_lag, lag(kl) OVER w AS kl_lag, lag(km) OVER w AS km_lag, lag(ko) OVER w AS ko_lag, lag(kp) OVER w AS kp_lag, lag(kt) OVER w AS kt_lag, lag(ku) OVER w AS ku_lag, lag(s) OVER w AS s_lag, lag(sa) OVER w AS sa_lag, lag(sb) OVER w AS sb_lag, lag(sc) OVER w AS sc_lag, lag(sd) OVER w AS sd_lag, lag(total) OVER w AS total_lag, lag(cases) OVER w AS cases_lag, lag(unit_cost) OVER w AS unit_cost_lag, lead(a) OVER w AS a_lead, lead(b) OVER w AS b_lead, lead(c) OVER w AS c_lead, lead(cb) OVER w AS cb_lead, lead(d) OVER w AS d_lead, lead(ds) OVER w AS ds_lead, lead(gd) OVER w AS gd_lead, lead(hd) OVER w AS hd_lead, lead(i1) OVER w AS i1_lead, lead(i2) OVER w AS i2_lead, lead(i3) OVER w AS i3_lead, lead(i4) OVER w AS i4_lead, lead(kb) OVER w AS kb_lead, lead(kc) OVER w AS kc_lead, lead(kg) OVER w AS kg_lead, lead(ki) OVER w AS ki_lead, lead(kj) OVER w AS kj_lead, lead(kk) OVER w AS kk_lead, lead(kl) OVER w AS kl_lead, lead(km) OVER w AS km_lead, lead(ko) OVER w AS ko_lead, lead(kp) OVER w AS kp_lead, lead(kt) OVER w AS kt_lead, lead(ku) OVER w AS ku_lead, lead(s) OVER w AS s_lead, lead(sa) OVER w AS sa_lead, lead(sb) OVER w AS sb_lead, lead(sc) OVER w AS sc_lead, lead(sd) OVER w AS sd_lead, lead(total) OVER w AS total_lead, lead(cases) OVER w AS cases_lead, lead(unit_cost) OVER w AS unit_cost_lead
  FROM t WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
k AS (SELECT * FROM o WHERE split = 'Train')
SELECT 'row_id' AS term, CASE WHEN regr_count(cases, row_id) >= 2 AND regr_sxx(cases, row_id) > 0 AND regr_syy(cases, row_id) > 0 THEN regr_sxy(cases, row_id) / sqrt(regr_sxx(cases, row_id) * regr_syy(cases, row_id)) END AS r_cases, CASE WHEN regr_count(unit_cost, row_id) >= 2 AND regr_sxx(unit_cost, row_id) > 0 AND regr_syy(unit_cost, row_id) > 0 THEN regr_sxy(unit_cost, row_id) / sqrt(regr_sxx(unit_cost, row_id) * regr_syy(unit_cost, row_id)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'region' AS term, CASE WHEN regr_count(cases, region) >= 2 AND regr_sxx(cases, region) > 0 AND regr_syy(cases, region) > 0 THEN regr_sxy(cases, region) / sqrt(regr_sxx(cases, region) * regr_syy(cases, region)) END AS r_cases, CASE WHEN regr_count(unit_cost, region) >= 2 AND regr_sxx(unit_cost, region) > 0 AND regr_syy(unit_cost, region) > 0 THEN regr_sxy(unit_cost, region) / sqrt(regr_sxx(unit_cost, region) * regr_syy(unit_cost, region)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'service' AS term, CASE WHEN regr_count(cases, service) >= 2 AND regr_sxx(cases, service) > 0 AND regr_syy(cases, service) > 0 THEN regr_sxy(cases, service) / sqrt(regr_sxx(cases, service) * regr_syy(cases, service)) END AS r_cases, CASE WHEN regr_count(unit_cost, service) >= 2 AND regr_sxx(unit_cost, service) > 0 AND regr_syy(unit_cost, service) > 0 THEN regr_sxy(unit_cost, service) / sqrt(regr_sxx(unit_cost, service) * regr_syy(unit_cost, service)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'members' AS term, CASE WHEN regr_count(cases, members) >= 2 AND regr_sxx(cases, members) > 0 AND regr_syy(cases, members) > 0 THEN regr_sxy(cases, members) / sqrt(regr_sxx(cases, members) * regr_syy(cases, members)) END AS r_cases, CASE WHEN regr_count(unit_cost, members) >= 2 AND regr_sxx(unit_cost, members) > 0 AND regr_syy(unit_cost, members) > 0 THEN regr_sxy(unit_cost, members) / sqrt(regr_sxx(unit_cost, members) * regr_syy(unit_cost, members)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'a' AS term, CASE WHEN regr_count(cases, a) >= 2 AND regr_sxx(cases, a) > 0 AND regr_syy(cases, a) > 0 THEN regr_sxy(cases, a) / sqrt(regr_sxx(cases, a) * regr_syy(cases, a)) END AS r_cases, CASE WHEN regr_count(unit_cost, a) >= 2 AND regr_sxx(unit_cost, a) > 0 AND regr_syy(unit_cost, a) > 0 THEN regr_sxy(unit_cost, a) / sqrt(regr_sxx(unit_cost, a) * regr_syy(unit_cost, a)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'b' AS term, CASE WHEN regr_count(cases, b) >= 2 AND regr_sxx(cases, b) > 0 AND regr_syy(cases, b) > 0 THEN regr_sxy(cases, b) / sqrt(regr_sxx(cases, b) * regr_syy(cases, b)) END AS r_cases, CASE WHEN regr_count(unit_cost, b) >= 2 AND regr_sxx(unit_cost, b) > 0 AND regr_syy(unit_cost, b) > 0 THEN regr_sxy(unit_cost, b) / sqrt(regr_sxx(unit_cost, b) * regr_syy(unit_cost, b)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'c' AS term, CASE WHEN regr_count(cases, c) >= 2 AND regr_sxx(cases, c) > 0 AND regr_syy(cases, c) > 0 THEN regr_sxy(cases, c) / sqrt(regr_sxx(cases, c) * regr_syy(cases, c)) END AS r_cases, CASE WHEN regr_count(unit_cost, c) >= 2 AND regr_sxx(unit_cost, c) > 0 AND regr_syy(unit_cost, c) > 0 THEN regr_sxy(unit_cost, c) / sqrt(regr_sxx(unit_cost, c) * regr_syy(unit_cost, c)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'cb' AS term, CASE WHEN regr_count(cases, cb) >= 2 AND regr_sxx(cases, cb) > 0 AND regr_syy(cases, cb) > 0 THEN regr_sxy(cases, cb) / sqrt(regr_sxx(cases, cb) * regr_syy(cases, cb)) END AS r_cases, CASE WHEN regr_count(unit_cost, cb) >= 2 AND regr_sxx(unit_cost, cb) > 0 AND regr_syy(unit_cost, cb) > 0 THEN regr_sxy(unit_cost, cb) / sqrt(regr_sxx(unit_cost, cb) * regr_syy(unit_cost, cb)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'd' AS term, CASE WHEN regr_count(cases, d) >= 2 AND regr_sxx(cases, d) > 0 AND regr_syy(cases, d) > 0 THEN regr_sxy(cases, d) / sqrt(regr_sxx(cases, d) * regr_syy(cases, d)) END AS r_cases, CASE WHEN regr_count(unit_cost, d) >= 2 AND regr_sxx(unit_cost, d) > 0 AND regr_syy(unit_cost, d) > 0 THEN regr_sxy(unit_cost, d) / sqrt(regr_sxx(unit_cost, d) * regr_syy(unit_cost, d)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'gd' AS term, CASE WHEN regr_count(cases, gd) >= 2 AND regr_sxx(cases, gd) > 0 AND regr_syy(cases, gd) > 0 THEN regr_sxy(cases, gd) / sqrt(regr_sxx(cases, gd) * regr_syy(cases, gd)) END AS r_cases, CASE WHEN regr_count(unit_cost, gd) >= 2 AND regr_sxx(unit_cost, gd) > 0 AND regr_syy(unit_cost, gd) > 0 THEN regr_sxy(unit_cost, gd) / sqrt(regr_sxx(unit_cost, gd) * regr_syy(unit_cost, gd)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'hd' AS term, CASE WHEN regr_count(cases, hd) >= 2 AND regr_sxx(cases, hd) > 0 AND regr_syy(cases, hd) > 0 THEN regr_sxy(cases, hd) / sqrt(regr_sxx(cases, hd) * regr_syy(cases, hd)) END AS r_cases, CASE WHEN regr_count(unit_cost, hd) >= 2 AND regr_sxx(unit_cost, hd) > 0 AND regr_syy(unit_cost, hd) > 0 THEN regr_sxy(unit_cost, hd) / sqrt(regr_sxx(unit_cost, hd) * regr_syy(unit_cost, hd)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i1' AS term, CASE WHEN regr_count(cases, i1) >= 2 AND regr_sxx(cases, i1) > 0 AND regr_syy(cases, i1) > 0 THEN regr_sxy(cases, i1) / sqrt(regr_sxx(cases, i1) * regr_syy(cases, i1)) END AS r_cases, CASE WHEN regr_count(unit_cost, i1) >= 2 AND regr_sxx(unit_cost, i1) > 0 AND regr_syy(unit_cost, i1) > 0 THEN regr_sxy(unit_cost, i1) / sqrt(regr_sxx(unit_cost, i1) * regr_syy(unit_cost, i1)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i2' AS term, CASE WHEN regr_count(cases, i2) >= 2 AND regr_sxx(cases, i2) > 0 AND regr_syy(cases, i2) > 0 THEN regr_sxy(cases, i2) / sqrt(regr_sxx(cases, i2) * regr_syy(cases, i2)) END AS r_cases, CASE WHEN regr_count(unit_cost, i2) >= 2 AND regr_sxx(unit_cost, i2) > 0 AND regr_syy(unit_cost, i2) > 0 THEN regr_sxy(unit_cost, i2) / sqrt(regr_sxx(unit_cost, i2) * regr_syy(unit_cost, i2)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i3' AS term, CASE WHEN regr_count(cases, i3) >= 2 AND regr_sxx(cases, i3) > 0 AND regr_syy(cases, i3) > 0 THEN regr_sxy(cases, i3) / sqrt(regr_sxx(cases, i3) * regr_syy(cases, i3)) END AS r_cases, CASE WHEN regr_count(unit_cost, i3) >= 2 AND regr_sxx(unit_cost, i3) > 0 AND regr_syy(unit_cost, i3) > 0 THEN regr_sxy(unit_cost, i3) / sqrt(regr_sxx(unit_cost, i3) * regr_syy(unit_cost, i3)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i4' AS term, CASE WHEN regr_count(cases, i4) >= 2 AND regr_sxx(cases, i4) > 0 AND regr_syy(cases, i4) > 0 THEN regr_sxy(cases, i4) / sqrt(regr_sxx(cases, i4) * regr_syy(cases, i4)) END AS r_cases, CASE WHEN regr_count(unit_cost, i4) >= 2 AND regr_sxx(unit_cost, i4) > 0 AND regr_syy(unit_cost, i4) > 0 THEN regr_sxy(unit_cost, i4) / sqrt(regr_sxx(unit_cost, i4) * regr_syy(unit_cost, i4)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kb' AS term, CASE WHEN regr_count(cases, kb) >= 2 AND regr_sxx(cases, kb) > 0 AND regr_syy(cases, kb) > 0 THEN regr_sxy(cases, kb) / sqrt(regr_sxx(cases, kb) * regr_syy(cases, kb)) END AS r_cases, CASE WHEN regr_count(unit_cost, kb) >= 2 AND regr_sxx(unit_cost, kb) > 0 AND regr_syy(unit_cost, kb) > 0 THEN regr_sxy(unit_cost, kb) / sqrt(regr_sxx(unit_cost, kb) * regr_syy(unit_cost, kb)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kc' AS term, CASE WHEN regr_count(cases, kc) >= 2 AND regr_sxx(cases, kc) > 0 AND regr_syy(cases, kc) > 0 THEN regr_sxy(cases, kc) / sqrt(regr_sxx(cases, kc) * regr_syy(cases, kc)) END AS r_cases, CASE WHEN regr_count(unit_cost, kc) >= 2 AND regr_sxx(unit_cost, kc) > 0 AND regr_syy(unit_cost, kc) > 0 THEN regr_sxy(unit_cost, kc) / sqrt(regr_sxx(unit_cost, kc) * regr_syy(unit_cost, kc)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kg' AS term, CASE WHEN regr_count(cases, kg) >= 2 AND regr_sxx(cases, kg) > 0 AND regr_syy(cases, kg) > 0 THEN regr_sxy(cases, kg) / sqrt(regr_sxx(cases, kg) * regr_syy(cases, kg)) END AS r_cases, CASE WHEN regr_count(unit_cost, kg) >= 2 AND regr_sxx(unit_cost, kg) > 0 AND regr_syy(unit_cost, kg) > 0 THEN regr_sxy(unit_cost, kg) / sqrt(regr_sxx(unit_cost, kg) * regr_syy(unit_cost, kg)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ki' AS term, CASE WHEN regr_count(cases, ki) >= 2 AND regr_sxx(cases, ki) > 0 AND regr_syy(cases, ki) > 0 THEN regr_sxy(cases, ki) / sqrt(regr_sxx(cases, ki) * regr_syy(cases, ki)) END AS r_cases, CASE WHEN regr_count(unit_cost, ki) >= 2 AND regr_sxx(unit_cost, ki) > 0 AND regr_syy(unit_cost, ki) > 0 THEN regr_sxy(unit_cost, ki) / sqrt(regr_sxx(unit_cost, ki) * regr_syy(unit_cost, ki)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kj' AS term, CASE WHEN regr_count(cases, kj) >= 2 AND regr_sxx(cases, kj) > 0 AND regr_syy(cases, kj) > 0 THEN regr_sxy(cases, kj) / sqrt(regr_sxx(cases, kj) * regr_syy(cases, kj)) END AS r_cases, CASE WHEN regr_count(unit_cost, kj) >= 2 AND regr_sxx(unit_cost, kj) > 0 AND regr_syy(unit_cost, kj) > 0 THEN regr_sxy(unit_cost, kj) / sqrt(regr_sxx(unit_cost, kj) * regr_syy(unit_cost, kj)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kk' AS term, CASE WHEN regr_count(cases, kk) >= 2 AND regr_sxx(cases, kk) > 0 AND regr_syy(cases, kk) > 0 THEN regr_sxy(cases, kk) / sqrt(regr_sxx(cases, kk) * regr_syy(cases, kk)) END AS r_cases, CASE WHEN regr_count(unit_cost, kk) >= 2 AND regr_sxx(unit_cost, kk) > 0 AND regr_syy(unit_cost, kk) > 0 THEN regr_sxy(unit_cost, kk) / sqrt(regr_sxx(unit_cost, kk) * regr_syy(unit_cost, kk)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kl' AS term, CASE WHEN regr_count(cases, kl) >= 2 AND regr_sxx(cases, kl) > 0 AND regr_syy(cases, kl) > 0 THEN regr_sxy(cases, kl) / sqrt(regr_sxx(cases, kl) * regr_syy(cases, kl)) END AS r_cases, CASE WHEN regr_count(unit_cost, kl) >= 2 AND regr_sxx(unit_cost, kl) > 0 AND regr_syy(unit_cost, kl) > 0 THEN regr_sxy(unit_cost, kl) / sqrt(regr_sxx(unit_cost, kl) * regr_syy(unit_cost, kl)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'km' AS term, CASE WHEN regr_count(cases, km) >= 2 AND regr_sxx(cases, km) > 0 AND regr_syy(cases, km) > 0 THEN regr_sxy(cases, km) / sqrt(regr_sxx(cases, km) * regr_syy(cases, km)) END AS r_cases, CASE WHEN regr_count(unit_cost, km) >= 2 AND regr_sxx(unit_cost, km) > 0 AND regr_syy(unit_cost, km) > 0 THEN regr_sxy(unit_cost, km) / sqrt(regr_sxx(unit_cost, km) * regr_syy(unit_cost, km)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ko' AS term, CASE WHEN regr_count(cases, ko) >= 2 AND regr_sxx(cases, ko) > 0 AND regr_syy(cases, ko) > 0 THEN regr_sxy(cases, ko) / sqrt(regr_sxx(cases, ko) * regr_syy(cases, ko)) END AS r_cases, CASE WHEN regr_count(unit_cost, ko) >= 2 AND regr_sxx(unit_cost, ko) > 0 AND regr_syy(unit_cost, ko) > 0 THEN regr_sxy(unit_cost, ko) / sqrt(regr_sxx(unit_cost, ko) * regr_syy(unit_cost, ko)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kp' AS term, CASE WHEN regr_count(cases, kp) >= 2 AND regr_sxx(cases, kp) > 0 AND regr_syy(cases, kp) > 0 THEN regr_sxy(cases, kp) / sqrt(regr_sxx(cases, kp) * regr_syy(cases, kp)) END AS r_cases, CASE WHEN regr_count(unit_cost, kp) >= 2 AND regr_sxx(unit_cost, kp) > 0 AND regr_syy(unit_cost, kp) > 0 THEN regr_sxy(unit_cost, kp) / sqrt(regr_sxx(unit_cost, kp) * regr_syy(unit_cost, kp)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kt' AS term, CASE WHEN regr_count(cases, kt) >= 2 AND regr_sxx(cases, kt) > 0 AND regr_syy(cases, kt) > 0 THEN regr_sxy(cases, kt) / sqrt(regr_sxx(cases, kt) * regr_syy(cases, kt)) END AS r_cases, CASE WHEN regr_count(unit_cost, kt) >= 2 AND regr_sxx(unit_cost, kt) > 0 AND regr_syy(unit_cost, kt) > 0 THEN regr_sxy(unit_cost, kt) / sqrt(regr_sxx(unit_cost, kt) * regr_syy(unit_cost, kt)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ku' AS term, CASE WHEN regr_count(cases, ku) >= 2 AND regr_sxx(cases, ku) > 0 AND regr_syy(cases, ku) > 0 THEN regr_sxy(cases, ku) / sqrt(regr_sxx(cases, ku) * regr_syy(cases, ku)) END AS r_cases, CASE WHEN regr_count(unit_cost, ku) >= 2 AND regr_sxx(unit_cost, ku) > 0 AND regr_syy(unit_cost, ku) > 0 THEN regr_sxy(unit_cost, ku) / sqrt(regr_sxx(unit_cost, ku) * regr_syy(unit_cost, ku)) END AS r_unit_cost FROM k
UNION ALL
SELECT 's' AS term, CASE WHEN regr_count(cases, s) >= 2 AND regr_sxx(cases, s) > 0 AND regr_syy(cases, s) > 0 THEN regr_sxy(cases, s) / sqrt(regr_sxx(cases, s) * regr_syy(cases, s)) END AS r_cases, CASE WHEN regr_count(unit_cost, s) >= 2 AND regr_sxx(unit_cost, s) > 0 AND regr_syy(unit_cost, s) > 0 THEN regr_sxy(unit_cost, s) / sqrt(regr_sxx(unit_cost, s) * regr_syy(unit_cost, s)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sa' AS term, CASE WHEN regr_count(cases, sa) >= 2 AND regr_sxx(cases, sa) > 0 AND regr_syy(cases, sa) > 0 THEN regr_sxy(cases, sa) / sqrt(regr_sxx(cases, sa) * regr_syy(cases, sa)) END AS r_cases, CASE WHEN regr_count(unit_cost, sa) >= 2 AND regr_sxx(unit_cost, sa) > 0 AND regr_syy(unit_cost, sa) > 0 THEN regr_sxy(unit_cost, sa) / sqrt(regr_sxx(unit_cost, sa) * regr_syy(unit_cost, sa)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sb' AS term, CASE WHEN regr_count(cases, sb) >= 2 AND regr_sxx(cases, sb) > 0 AND regr_syy(cases, sb) > 0 THEN regr_sxy(cases, sb) / sqrt(regr_sxx(cases, sb) * regr_syy(cases, sb)) END AS r_cases, CASE WHEN regr_count(unit_cost, sb) >= 2 AND regr_sxx(unit_cost, sb) > 0 AND regr_syy(unit_cost, sb) > 0 THEN regr_sxy(unit_cost, sb) / sqrt(regr_sxx(unit_cost, sb) * regr_syy(unit_cost, sb)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sc' AS term, CASE WHEN regr_count(cases, sc) >= 2 AND regr_sxx(cases, sc) > 0 AND regr_syy(cases, sc) > 0 THEN regr_sxy(cases, sc) / sqrt(regr_sxx(cases, sc) * regr_syy(cases, sc)) END AS r_cases, CASE WHEN regr_count(unit_cost, sc) >= 2 AND regr_sxx(unit_cost, sc) > 0 AND regr_syy(unit_cost, sc) > 0 THEN regr_sxy(unit_cost, sc) / sqrt(regr_sxx(unit_cost, sc) * regr_syy(unit_cost, sc)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sd' AS term, CASE WHEN regr_count(cases, sd) >= 2 AND regr_sxx(cases, sd) > 0 AND regr_syy(cases, sd) > 0 THEN regr_sxy(cases, sd) / sqrt(regr_sxx(cases, sd) * regr_syy(cases, sd)) END AS r_cases, CASE WHEN regr_count(unit_cost, sd) >= 2 AND regr_sxx(unit_cost, sd) > 0 AND regr_syy(unit_cost, sd) > 0 THEN regr_sxy(unit_cost, sd) / sqrt(regr_sxx(unit_cost, sd) * regr_syy(unit_cost, sd)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'total' AS term, CASE WHEN regr_count(cases, total) >= 2 AND regr_sxx(cases, total) > 0 AND regr_syy(cases, total) > 0 THEN regr_sxy(cases, total) / sqrt(regr_sxx(cases, total) * regr_syy(cases, total)) END AS r_cases, CASE WHEN regr_count(unit_cost, total) >= 2 AND regr_sxx(unit_cost, total) > 0 AND regr_syy(unit_cost, total) > 0 THEN regr_sxy(unit_cost, total) / sqrt(regr_sxx(unit_cost, total) * regr_syy(unit_cost, total)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'a_lag' AS term, CASE WHEN regr_count(cases, a_lag) >= 2 AND regr_sxx(cases, a_lag) > 0 AND regr_syy(cases, a_lag) > 0 THEN regr_sxy(cases, a_lag) / sqrt(regr_sxx(cases, a_lag) * regr_syy(cases, a_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, a_lag) >= 2 AND regr_sxx(unit_cost, a_lag) > 0 AND regr_syy(unit_cost, a_lag) > 0 THEN regr_sxy(unit_cost, a_lag) / sqrt(regr_sxx(unit_cost, a_lag) * regr_syy(unit_cost, a_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'b_lag' AS term, CASE WHEN regr_count(cases, b_lag) >= 2 AND regr_sxx(cases, b_lag) > 0 AND regr_syy(cases, b_lag) > 0 THEN regr_sxy(cases, b_lag) / sqrt(regr_sxx(cases, b_lag) * regr_syy(cases, b_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, b_lag) >= 2 AND regr_sxx(unit_cost, b_lag) > 0 AND regr_syy(unit_cost, b_lag) > 0 THEN regr_sxy(unit_cost, b_lag) / sqrt(regr_sxx(unit_cost, b_lag) * regr_syy(unit_cost, b_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'c_lag' AS term, CASE WHEN regr_count(cases, c_lag) >= 2 AND regr_sxx(cases, c_lag) > 0 AND regr_syy(cases, c_lag) > 0 THEN regr_sxy(cases, c_lag) / sqrt(regr_sxx(cases, c_lag) * regr_syy(cases, c_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, c_lag) >= 2 AND regr_sxx(unit_cost, c_lag) > 0 AND regr_syy(unit_cost, c_lag) > 0 THEN regr_sxy(unit_cost, c_lag) / sqrt(regr_sxx(unit_cost, c_lag) * regr_syy(unit_cost, c_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'cb_lag' AS term, CASE WHEN regr_count(cases, cb_lag) >= 2 AND regr_sxx(cases, cb_lag) > 0 AND regr_syy(cases, cb_lag) > 0 THEN regr_sxy(cases, cb_lag) / sqrt(regr_sxx(cases, cb_lag) * regr_syy(cases, cb_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, cb_lag) >= 2 AND regr_sxx(unit_cost, cb_lag) > 0 AND regr_syy(unit_cost, cb_lag) > 0 THEN regr_sxy(unit_cost, cb_lag) / sqrt(regr_sxx(unit_cost, cb_lag) * regr_syy(unit_cost, cb_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'd_lag' AS term, CASE WHEN regr_count(cases, d_lag) >= 2 AND regr_sxx(cases, d_lag) > 0 AND regr_syy(cases, d_lag) > 0 THEN regr_sxy(cases, d_lag) / sqrt(regr_sxx(cases, d_lag) * regr_syy(cases, d_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, d_lag) >= 2 AND regr_sxx(unit_cost, d_lag) > 0 AND regr_syy(unit_cost, d_lag) > 0 THEN regr_sxy(unit_cost, d_lag) / sqrt(regr_sxx(unit_cost, d_lag) * regr_syy(unit_cost, d_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ds_lag' AS term, CASE WHEN regr_count(cases, ds_lag) >= 2 AND regr_sxx(cases, ds_lag) > 0 AND regr_syy(cases, ds_lag) > 0 THEN regr_sxy(cases, ds_lag) / sqrt(regr_sxx(cases, ds_lag) * regr_syy(cases, ds_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, ds_lag) >= 2 AND regr_sxx(unit_cost, ds_lag) > 0 AND regr_syy(unit_cost, ds_lag) > 0 THEN regr_sxy(unit_cost, ds_lag) / sqrt(regr_sxx(unit_cost, ds_lag) * regr_syy(unit_cost, ds_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'gd_lag' AS term, CASE WHEN regr_count(cases, gd_lag) >= 2 AND regr_sxx(cases, gd_lag) > 0 AND regr_syy(cases, gd_lag) > 0 THEN regr_sxy(cases, gd_lag) / sqrt(regr_sxx(cases, gd_lag) * regr_syy(cases, gd_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, gd_lag) >= 2 AND regr_sxx(unit_cost, gd_lag) > 0 AND regr_syy(unit_cost, gd_lag) > 0 THEN regr_sxy(unit_cost, gd_lag) / sqrt(regr_sxx(unit_cost, gd_lag) * regr_syy(unit_cost, gd_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'hd_lag' AS term, CASE WHEN regr_count(cases, hd_lag) >= 2 AND regr_sxx(cases, hd_lag) > 0 AND regr_syy(cases, hd_lag) > 0 THEN regr_sxy(cases, hd_lag) / sqrt(regr_sxx(cases, hd_lag) * regr_syy(cases, hd_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, hd_lag) >= 2 AND regr_sxx(unit_cost, hd_lag) > 0 AND regr_syy(unit_cost, hd_lag) > 0 THEN regr_sxy(unit_cost, hd_lag) / sqrt(regr_sxx(unit_cost, hd_lag) * regr_syy(unit_cost, hd_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i1_lag' AS term, CASE WHEN regr_count(cases, i1_lag) >= 2 AND regr_sxx(cases, i1_lag) > 0 AND regr_syy(cases, i1_lag) > 0 THEN regr_sxy(cases, i1_lag) / sqrt(regr_sxx(cases, i1_lag) * regr_syy(cases, i1_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, i1_lag) >= 2 AND regr_sxx(unit_cost, i1_lag) > 0 AND regr_syy(unit_cost, i1_lag) > 0 THEN regr_sxy(unit_cost, i1_lag) / sqrt(regr_sxx(unit_cost, i1_lag) * regr_syy(unit_cost, i1_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i2_lag' AS term, CASE WHEN regr_count(cases, i2_lag) >= 2 AND regr_sxx(cases, i2_lag) > 0 AND regr_syy(cases, i2_lag) > 0 THEN regr_sxy(cases, i2_lag) / sqrt(regr_sxx(cases, i2_lag) * regr_syy(cases, i2_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, i2_lag) >= 2 AND regr_sxx(unit_cost, i2_lag) > 0 AND regr_syy(unit_cost, i2_lag) > 0 THEN regr_sxy(unit_cost, i2_lag) / sqrt(regr_sxx(unit_cost, i2_lag) * regr_syy(unit_cost, i2_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i3_lag' AS term, CASE WHEN regr_count(cases, i3_lag) >= 2 AND regr_sxx(cases, i3_lag) > 0 AND regr_syy(cases, i3_lag) > 0 THEN regr_sxy(cases, i3_lag) / sqrt(regr_sxx(cases, i3_lag) * regr_syy(cases, i3_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, i3_lag) >= 2 AND regr_sxx(unit_cost, i3_lag) > 0 AND regr_syy(unit_cost, i3_lag) > 0 THEN regr_sxy(unit_cost, i3_lag) / sqrt(regr_sxx(unit_cost, i3_lag) * regr_syy(unit_cost, i3_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i4_lag' AS term, CASE WHEN regr_count(cases, i4_lag) >= 2 AND regr_sxx(cases, i4_lag) > 0 AND regr_syy(cases, i4_lag) > 0 THEN regr_sxy(cases, i4_lag) / sqrt(regr_sxx(cases, i4_lag) * regr_syy(cases, i4_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, i4_lag) >= 2 AND regr_sxx(unit_cost, i4_lag) > 0 AND regr_syy(unit_cost, i4_lag) > 0 THEN regr_sxy(unit_cost, i4_lag) / sqrt(regr_sxx(unit_cost, i4_lag) * regr_syy(unit_cost, i4_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kb_lag' AS term, CASE WHEN regr_count(cases, kb_lag) >= 2 AND regr_sxx(cases, kb_lag) > 0 AND regr_syy(cases, kb_lag) > 0 THEN regr_sxy(cases, kb_lag) / sqrt(regr_sxx(cases, kb_lag) * regr_syy(cases, kb_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kb_lag) >= 2 AND regr_sxx(unit_cost, kb_lag) > 0 AND regr_syy(unit_cost, kb_lag) > 0 THEN regr_sxy(unit_cost, kb_lag) / sqrt(regr_sxx(unit_cost, kb_lag) * regr_syy(unit_cost, kb_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kc_lag' AS term, CASE WHEN regr_count(cases, kc_lag) >= 2 AND regr_sxx(cases, kc_lag) > 0 AND regr_syy(cases, kc_lag) > 0 THEN regr_sxy(cases, kc_lag) / sqrt(regr_sxx(cases, kc_lag) * regr_syy(cases, kc_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kc_lag) >= 2 AND regr_sxx(unit_cost, kc_lag) > 0 AND regr_syy(unit_cost, kc_lag) > 0 THEN regr_sxy(unit_cost, kc_lag) / sqrt(regr_sxx(unit_cost, kc_lag) * regr_syy(unit_cost, kc_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kg_lag' AS term, CASE WHEN regr_count(cases, kg_lag) >= 2 AND regr_sxx(cases, kg_lag) > 0 AND regr_syy(cases, kg_lag) > 0 THEN regr_sxy(cases, kg_lag) / sqrt(regr_sxx(cases, kg_lag) * regr_syy(cases, kg_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kg_lag) >= 2 AND regr_sxx(unit_cost, kg_lag) > 0 AND regr_syy(unit_cost, kg_lag) > 0 THEN regr_sxy(unit_cost, kg_lag) / sqrt(regr_sxx(unit_cost, kg_lag) * regr_syy(unit_cost, kg_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ki_lag' AS term, CASE WHEN regr_count(cases, ki_lag) >= 2 AND regr_sxx(cases, ki_lag) > 0 AND regr_syy(cases, ki_lag) > 0 THEN regr_sxy(cases, ki_lag) / sqrt(regr_sxx(cases, ki_lag) * regr_syy(cases, ki_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, ki_lag) >= 2 AND regr_sxx(unit_cost, ki_lag) > 0 AND regr_syy(unit_cost, ki_lag) > 0 THEN regr_sxy(unit_cost, ki_lag) / sqrt(regr_sxx(unit_cost, ki_lag) * regr_syy(unit_cost, ki_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kj_lag' AS term, CASE WHEN regr_count(cases, kj_lag) >= 2 AND regr_sxx(cases, kj_lag) > 0 AND regr_syy(cases, kj_lag) > 0 THEN regr_sxy(cases, kj_lag) / sqrt(regr_sxx(cases, kj_lag) * regr_syy(cases, kj_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kj_lag) >= 2 AND regr_sxx(unit_cost, kj_lag) > 0 AND regr_syy(unit_cost, kj_lag) > 0 THEN regr_sxy(unit_cost, kj_lag) / sqrt(regr_sxx(unit_cost, kj_lag) * regr_syy(unit_cost, kj_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kk_lag' AS term, CASE WHEN regr_count(cases, kk_lag) >= 2 AND regr_sxx(cases, kk_lag) > 0 AND regr_syy(cases, kk_lag) > 0 THEN regr_sxy(cases, kk_lag) / sqrt(regr_sxx(cases, kk_lag) * regr_syy(cases, kk_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kk_lag) >= 2 AND regr_sxx(unit_cost, kk_lag) > 0 AND regr_syy(unit_cost, kk_lag) > 0 THEN regr_sxy(unit_cost, kk_lag) / sqrt(regr_sxx(unit_cost, kk_lag) * regr_syy(unit_cost, kk_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kl_lag' AS term, CASE WHEN regr_count(cases, kl_lag) >= 2 AND regr_sxx(cases, kl_lag) > 0 AND regr_syy(cases, kl_lag) > 0 THEN regr_sxy(cases, kl_lag) / sqrt(regr_sxx(cases, kl_lag) * regr_syy(cases, kl_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kl_lag) >= 2 AND regr_sxx(unit_cost, kl_lag) > 0 AND regr_syy(unit_cost, kl_lag) > 0 THEN regr_sxy(unit_cost, kl_lag) / sqrt(regr_sxx(unit_cost, kl_lag) * regr_syy(unit_cost, kl_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'km_lag' AS term, CASE WHEN regr_count(cases, km_lag) >= 2 AND regr_sxx(cases, km_lag) > 0 AND regr_syy(cases, km_lag) > 0 THEN regr_sxy(cases, km_lag) / sqrt(regr_sxx(cases, km_lag) * regr_syy(cases, km_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, km_lag) >= 2 AND regr_sxx(unit_cost, km_lag) > 0 AND regr_syy(unit_cost, km_lag) > 0 THEN regr_sxy(unit_cost, km_lag) / sqrt(regr_sxx(unit_cost, km_lag) * regr_syy(unit_cost, km_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ko_lag' AS term, CASE WHEN regr_count(cases, ko_lag) >= 2 AND regr_sxx(cases, ko_lag) > 0 AND regr_syy(cases, ko_lag) > 0 THEN regr_sxy(cases, ko_lag) / sqrt(regr_sxx(cases, ko_lag) * regr_syy(cases, ko_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, ko_lag) >= 2 AND regr_sxx(unit_cost, ko_lag) > 0 AND regr_syy(unit_cost, ko_lag) > 0 THEN regr_sxy(unit_cost, ko_lag) / sqrt(regr_sxx(unit_cost, ko_lag) * regr_syy(unit_cost, ko_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kp_lag' AS term, CASE WHEN regr_count(cases, kp_lag) >= 2 AND regr_sxx(cases, kp_lag) > 0 AND regr_syy(cases, kp_lag) > 0 THEN regr_sxy(cases, kp_lag) / sqrt(regr_sxx(cases, kp_lag) * regr_syy(cases, kp_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kp_lag) >= 2 AND regr_sxx(unit_cost, kp_lag) > 0 AND regr_syy(unit_cost, kp_lag) > 0 THEN regr_sxy(unit_cost, kp_lag) / sqrt(regr_sxx(unit_cost, kp_lag) * regr_syy(unit_cost, kp_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kt_lag' AS term, CASE WHEN regr_count(cases, kt_lag) >= 2 AND regr_sxx(cases, kt_lag) > 0 AND regr_syy(cases, kt_lag) > 0 THEN regr_sxy(cases, kt_lag) / sqrt(regr_sxx(cases, kt_lag) * regr_syy(cases, kt_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, kt_lag) >= 2 AND regr_sxx(unit_cost, kt_lag) > 0 AND regr_syy(unit_cost, kt_lag) > 0 THEN regr_sxy(unit_cost, kt_lag) / sqrt(regr_sxx(unit_cost, kt_lag) * regr_syy(unit_cost, kt_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ku_lag' AS term, CASE WHEN regr_count(cases, ku_lag) >= 2 AND regr_sxx(cases, ku_lag) > 0 AND regr_syy(cases, ku_lag) > 0 THEN regr_sxy(cases, ku_lag) / sqrt(regr_sxx(cases, ku_lag) * regr_syy(cases, ku_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, ku_lag) >= 2 AND regr_sxx(unit_cost, ku_lag) > 0 AND regr_syy(unit_cost, ku_lag) > 0 THEN regr_sxy(unit_cost, ku_lag) / sqrt(regr_sxx(unit_cost, ku_lag) * regr_syy(unit_cost, ku_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 's_lag' AS term, CASE WHEN regr_count(cases, s_lag) >= 2 AND regr_sxx(cases, s_lag) > 0 AND regr_syy(cases, s_lag) > 0 THEN regr_sxy(cases, s_lag) / sqrt(regr_sxx(cases, s_lag) * regr_syy(cases, s_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, s_lag) >= 2 AND regr_sxx(unit_cost, s_lag) > 0 AND regr_syy(unit_cost, s_lag) > 0 THEN regr_sxy(unit_cost, s_lag) / sqrt(regr_sxx(unit_cost, s_lag) * regr_syy(unit_cost, s_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sa_lag' AS term, CASE WHEN regr_count(cases, sa_lag) >= 2 AND regr_sxx(cases, sa_lag) > 0 AND regr_syy(cases, sa_lag) > 0 THEN regr_sxy(cases, sa_lag) / sqrt(regr_sxx(cases, sa_lag) * regr_syy(cases, sa_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, sa_lag) >= 2 AND regr_sxx(unit_cost, sa_lag) > 0 AND regr_syy(unit_cost, sa_lag) > 0 THEN regr_sxy(unit_cost, sa_lag) / sqrt(regr_sxx(unit_cost, sa_lag) * regr_syy(unit_cost, sa_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sb_lag' AS term, CASE WHEN regr_count(cases, sb_lag) >= 2 AND regr_sxx(cases, sb_lag) > 0 AND regr_syy(cases, sb_lag) > 0 THEN regr_sxy(cases, sb_lag) / sqrt(regr_sxx(cases, sb_lag) * regr_syy(cases, sb_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, sb_lag) >= 2 AND regr_sxx(unit_cost, sb_lag) > 0 AND regr_syy(unit_cost, sb_lag) > 0 THEN regr_sxy(unit_cost, sb_lag) / sqrt(regr_sxx(unit_cost, sb_lag) * regr_syy(unit_cost, sb_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sc_lag' AS term, CASE WHEN regr_count(cases, sc_lag) >= 2 AND regr_sxx(cases, sc_lag) > 0 AND regr_syy(cases, sc_lag) > 0 THEN regr_sxy(cases, sc_lag) / sqrt(regr_sxx(cases, sc_lag) * regr_syy(cases, sc_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, sc_lag) >= 2 AND regr_sxx(unit_cost, sc_lag) > 0 AND regr_syy(unit_cost, sc_lag) > 0 THEN regr_sxy(unit_cost, sc_lag) / sqrt(regr_sxx(unit_cost, sc_lag) * regr_syy(unit_cost, sc_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sd_lag' AS term, CASE WHEN regr_count(cases, sd_lag) >= 2 AND regr_sxx(cases, sd_lag) > 0 AND regr_syy(cases, sd_lag) > 0 THEN regr_sxy(cases, sd_lag) / sqrt(regr_sxx(cases, sd_lag) * regr_syy(cases, sd_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, sd_lag) >= 2 AND regr_sxx(unit_cost, sd_lag) > 0 AND regr_syy(unit_cost, sd_lag) > 0 THEN regr_sxy(unit_cost, sd_lag) / sqrt(regr_sxx(unit_cost, sd_lag) * regr_syy(unit_cost, sd_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'total_lag' AS term, CASE WHEN regr_count(cases, total_lag) >= 2 AND regr_sxx(cases, total_lag) > 0 AND regr_syy(cases, total_lag) > 0 THEN regr_sxy(cases, total_lag) / sqrt(regr_sxx(cases, total_lag) * regr_syy(cases, total_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, total_lag) >= 2 AND regr_sxx(unit_cost, total_lag) > 0 AND regr_syy(unit_cost, total_lag) > 0 THEN regr_sxy(unit_cost, total_lag) / sqrt(regr_sxx(unit_cost, total_lag) * regr_syy(unit_cost, total_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'cases_lag' AS term, CASE WHEN regr_count(cases, cases_lag) >= 2 AND regr_sxx(cases, cases_lag) > 0 AND regr_syy(cases, cases_lag) > 0 THEN regr_sxy(cases, cases_lag) / sqrt(regr_sxx(cases, cases_lag) * regr_syy(cases, cases_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, cases_lag) >= 2 AND regr_sxx(unit_cost, cases_lag) > 0 AND regr_syy(unit_cost, cases_lag) > 0 THEN regr_sxy(unit_cost, cases_lag) / sqrt(regr_sxx(unit_cost, cases_lag) * regr_syy(unit_cost, cases_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'unit_cost_lag' AS term, CASE WHEN regr_count(cases, unit_cost_lag) >= 2 AND regr_sxx(cases, unit_cost_lag) > 0 AND regr_syy(cases, unit_cost_lag) > 0 THEN regr_sxy(cases, unit_cost_lag) / sqrt(regr_sxx(cases, unit_cost_lag) * regr_syy(cases, unit_cost_lag)) END AS r_cases, CASE WHEN regr_count(unit_cost, unit_cost_lag) >= 2 AND regr_sxx(unit_cost, unit_cost_lag) > 0 AND regr_syy(unit_cost, unit_cost_lag) > 0 THEN regr_sxy(unit_cost, unit_cost_lag) / sqrt(regr_sxx(unit_cost, unit_cost_lag) * regr_syy(unit_cost, unit_cost_lag)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'a_lead' AS term, CASE WHEN regr_count(cases, a_lead) >= 2 AND regr_sxx(cases, a_lead) > 0 AND regr_syy(cases, a_lead) > 0 THEN regr_sxy(cases, a_lead) / sqrt(regr_sxx(cases, a_lead) * regr_syy(cases, a_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, a_lead) >= 2 AND regr_sxx(unit_cost, a_lead) > 0 AND regr_syy(unit_cost, a_lead) > 0 THEN regr_sxy(unit_cost, a_lead) / sqrt(regr_sxx(unit_cost, a_lead) * regr_syy(unit_cost, a_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'b_lead' AS term, CASE WHEN regr_count(cases, b_lead) >= 2 AND regr_sxx(cases, b_lead) > 0 AND regr_syy(cases, b_lead) > 0 THEN regr_sxy(cases, b_lead) / sqrt(regr_sxx(cases, b_lead) * regr_syy(cases, b_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, b_lead) >= 2 AND regr_sxx(unit_cost, b_lead) > 0 AND regr_syy(unit_cost, b_lead) > 0 THEN regr_sxy(unit_cost, b_lead) / sqrt(regr_sxx(unit_cost, b_lead) * regr_syy(unit_cost, b_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'c_lead' AS term, CASE WHEN regr_count(cases, c_lead) >= 2 AND regr_sxx(cases, c_lead) > 0 AND regr_syy(cases, c_lead) > 0 THEN regr_sxy(cases, c_lead) / sqrt(regr_sxx(cases, c_lead) * regr_syy(cases, c_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, c_lead) >= 2 AND regr_sxx(unit_cost, c_lead) > 0 AND regr_syy(unit_cost, c_lead) > 0 THEN regr_sxy(unit_cost, c_lead) / sqrt(regr_sxx(unit_cost, c_lead) * regr_syy(unit_cost, c_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'cb_lead' AS term, CASE WHEN regr_count(cases, cb_lead) >= 2 AND regr_sxx(cases, cb_lead) > 0 AND regr_syy(cases, cb_lead) > 0 THEN regr_sxy(cases, cb_lead) / sqrt(regr_sxx(cases, cb_lead) * regr_syy(cases, cb_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, cb_lead) >= 2 AND regr_sxx(unit_cost, cb_lead) > 0 AND regr_syy(unit_cost, cb_lead) > 0 THEN regr_sxy(unit_cost, cb_lead) / sqrt(regr_sxx(unit_cost, cb_lead) * regr_syy(unit_cost, cb_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'd_lead' AS term, CASE WHEN regr_count(cases, d_lead) >= 2 AND regr_sxx(cases, d_lead) > 0 AND regr_syy(cases, d_lead) > 0 THEN regr_sxy(cases, d_lead) / sqrt(regr_sxx(cases, d_lead) * regr_syy(cases, d_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, d_lead) >= 2 AND regr_sxx(unit_cost, d_lead) > 0 AND regr_syy(unit_cost, d_lead) > 0 THEN regr_sxy(unit_cost, d_lead) / sqrt(regr_sxx(unit_cost, d_lead) * regr_syy(unit_cost, d_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ds_lead' AS term, CASE WHEN regr_count(cases, ds_lead) >= 2 AND regr_sxx(cases, ds_lead) > 0 AND regr_syy(cases, ds_lead) > 0 THEN regr_sxy(cases, ds_lead) / sqrt(regr_sxx(cases, ds_lead) * regr_syy(cases, ds_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, ds_lead) >= 2 AND regr_sxx(unit_cost, ds_lead) > 0 AND regr_syy(unit_cost, ds_lead) > 0 THEN regr_sxy(unit_cost, ds_lead) / sqrt(regr_sxx(unit_cost, ds_lead) * regr_syy(unit_cost, ds_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'gd_lead' AS term, CASE WHEN regr_count(cases, gd_lead) >= 2 AND regr_sxx(cases, gd_lead) > 0 AND regr_syy(cases, gd_lead) > 0 THEN regr_sxy(cases, gd_lead) / sqrt(regr_sxx(cases, gd_lead) * regr_syy(cases, gd_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, gd_lead) >= 2 AND regr_sxx(unit_cost, gd_lead) > 0 AND regr_syy(unit_cost, gd_lead) > 0 THEN regr_sxy(unit_cost, gd_lead) / sqrt(regr_sxx(unit_cost, gd_lead) * regr_syy(unit_cost, gd_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'hd_lead' AS term, CASE WHEN regr_count(cases, hd_lead) >= 2 AND regr_sxx(cases, hd_lead) > 0 AND regr_syy(cases, hd_lead) > 0 THEN regr_sxy(cases, hd_lead) / sqrt(regr_sxx(cases, hd_lead) * regr_syy(cases, hd_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, hd_lead) >= 2 AND regr_sxx(unit_cost, hd_lead) > 0 AND regr_syy(unit_cost, hd_lead) > 0 THEN regr_sxy(unit_cost, hd_lead) / sqrt(regr_sxx(unit_cost, hd_lead) * regr_syy(unit_cost, hd_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i1_lead' AS term, CASE WHEN regr_count(cases, i1_lead) >= 2 AND regr_sxx(cases, i1_lead) > 0 AND regr_syy(cases, i1_lead) > 0 THEN regr_sxy(cases, i1_lead) / sqrt(regr_sxx(cases, i1_lead) * regr_syy(cases, i1_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, i1_lead) >= 2 AND regr_sxx(unit_cost, i1_lead) > 0 AND regr_syy(unit_cost, i1_lead) > 0 THEN regr_sxy(unit_cost, i1_lead) / sqrt(regr_sxx(unit_cost, i1_lead) * regr_syy(unit_cost, i1_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i2_lead' AS term, CASE WHEN regr_count(cases, i2_lead) >= 2 AND regr_sxx(cases, i2_lead) > 0 AND regr_syy(cases, i2_lead) > 0 THEN regr_sxy(cases, i2_lead) / sqrt(regr_sxx(cases, i2_lead) * regr_syy(cases, i2_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, i2_lead) >= 2 AND regr_sxx(unit_cost, i2_lead) > 0 AND regr_syy(unit_cost, i2_lead) > 0 THEN regr_sxy(unit_cost, i2_lead) / sqrt(regr_sxx(unit_cost, i2_lead) * regr_syy(unit_cost, i2_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i3_lead' AS term, CASE WHEN regr_count(cases, i3_lead) >= 2 AND regr_sxx(cases, i3_lead) > 0 AND regr_syy(cases, i3_lead) > 0 THEN regr_sxy(cases, i3_lead) / sqrt(regr_sxx(cases, i3_lead) * regr_syy(cases, i3_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, i3_lead) >= 2 AND regr_sxx(unit_cost, i3_lead) > 0 AND regr_syy(unit_cost, i3_lead) > 0 THEN regr_sxy(unit_cost, i3_lead) / sqrt(regr_sxx(unit_cost, i3_lead) * regr_syy(unit_cost, i3_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'i4_lead' AS term, CASE WHEN regr_count(cases, i4_lead) >= 2 AND regr_sxx(cases, i4_lead) > 0 AND regr_syy(cases, i4_lead) > 0 THEN regr_sxy(cases, i4_lead) / sqrt(regr_sxx(cases, i4_lead) * regr_syy(cases, i4_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, i4_lead) >= 2 AND regr_sxx(unit_cost, i4_lead) > 0 AND regr_syy(unit_cost, i4_lead) > 0 THEN regr_sxy(unit_cost, i4_lead) / sqrt(regr_sxx(unit_cost, i4_lead) * regr_syy(unit_cost, i4_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kb_lead' AS term, CASE WHEN regr_count(cases, kb_lead) >= 2 AND regr_sxx(cases, kb_lead) > 0 AND regr_syy(cases, kb_lead) > 0 THEN regr_sxy(cases, kb_lead) / sqrt(regr_sxx(cases, kb_lead) * regr_syy(cases, kb_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kb_lead) >= 2 AND regr_sxx(unit_cost, kb_lead) > 0 AND regr_syy(unit_cost, kb_lead) > 0 THEN regr_sxy(unit_cost, kb_lead) / sqrt(regr_sxx(unit_cost, kb_lead) * regr_syy(unit_cost, kb_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kc_lead' AS term, CASE WHEN regr_count(cases, kc_lead) >= 2 AND regr_sxx(cases, kc_lead) > 0 AND regr_syy(cases, kc_lead) > 0 THEN regr_sxy(cases, kc_lead) / sqrt(regr_sxx(cases, kc_lead) * regr_syy(cases, kc_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kc_lead) >= 2 AND regr_sxx(unit_cost, kc_lead) > 0 AND regr_syy(unit_cost, kc_lead) > 0 THEN regr_sxy(unit_cost, kc_lead) / sqrt(regr_sxx(unit_cost, kc_lead) * regr_syy(unit_cost, kc_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kg_lead' AS term, CASE WHEN regr_count(cases, kg_lead) >= 2 AND regr_sxx(cases, kg_lead) > 0 AND regr_syy(cases, kg_lead) > 0 THEN regr_sxy(cases, kg_lead) / sqrt(regr_sxx(cases, kg_lead) * regr_syy(cases, kg_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kg_lead) >= 2 AND regr_sxx(unit_cost, kg_lead) > 0 AND regr_syy(unit_cost, kg_lead) > 0 THEN regr_sxy(unit_cost, kg_lead) / sqrt(regr_sxx(unit_cost, kg_lead) * regr_syy(unit_cost, kg_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ki_lead' AS term, CASE WHEN regr_count(cases, ki_lead) >= 2 AND regr_sxx(cases, ki_lead) > 0 AND regr_syy(cases, ki_lead) > 0 THEN regr_sxy(cases, ki_lead) / sqrt(regr_sxx(cases, ki_lead) * regr_syy(cases, ki_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, ki_lead) >= 2 AND regr_sxx(unit_cost, ki_lead) > 0 AND regr_syy(unit_cost, ki_lead) > 0 THEN regr_sxy(unit_cost, ki_lead) / sqrt(regr_sxx(unit_cost, ki_lead) * regr_syy(unit_cost, ki_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kj_lead' AS term, CASE WHEN regr_count(cases, kj_lead) >= 2 AND regr_sxx(cases, kj_lead) > 0 AND regr_syy(cases, kj_lead) > 0 THEN regr_sxy(cases, kj_lead) / sqrt(regr_sxx(cases, kj_lead) * regr_syy(cases, kj_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kj_lead) >= 2 AND regr_sxx(unit_cost, kj_lead) > 0 AND regr_syy(unit_cost, kj_lead) > 0 THEN regr_sxy(unit_cost, kj_lead) / sqrt(regr_sxx(unit_cost, kj_lead) * regr_syy(unit_cost, kj_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kk_lead' AS term, CASE WHEN regr_count(cases, kk_lead) >= 2 AND regr_sxx(cases, kk_lead) > 0 AND regr_syy(cases, kk_lead) > 0 THEN regr_sxy(cases, kk_lead) / sqrt(regr_sxx(cases, kk_lead) * regr_syy(cases, kk_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kk_lead) >= 2 AND regr_sxx(unit_cost, kk_lead) > 0 AND regr_syy(unit_cost, kk_lead) > 0 THEN regr_sxy(unit_cost, kk_lead) / sqrt(regr_sxx(unit_cost, kk_lead) * regr_syy(unit_cost, kk_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kl_lead' AS term, CASE WHEN regr_count(cases, kl_lead) >= 2 AND regr_sxx(cases, kl_lead) > 0 AND regr_syy(cases, kl_lead) > 0 THEN regr_sxy(cases, kl_lead) / sqrt(regr_sxx(cases, kl_lead) * regr_syy(cases, kl_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kl_lead) >= 2 AND regr_sxx(unit_cost, kl_lead) > 0 AND regr_syy(unit_cost, kl_lead) > 0 THEN regr_sxy(unit_cost, kl_lead) / sqrt(regr_sxx(unit_cost, kl_lead) * regr_syy(unit_cost, kl_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'km_lead' AS term, CASE WHEN regr_count(cases, km_lead) >= 2 AND regr_sxx(cases, km_lead) > 0 AND regr_syy(cases, km_lead) > 0 THEN regr_sxy(cases, km_lead) / sqrt(regr_sxx(cases, km_lead) * regr_syy(cases, km_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, km_lead) >= 2 AND regr_sxx(unit_cost, km_lead) > 0 AND regr_syy(unit_cost, km_lead) > 0 THEN regr_sxy(unit_cost, km_lead) / sqrt(regr_sxx(unit_cost, km_lead) * regr_syy(unit_cost, km_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ko_lead' AS term, CASE WHEN regr_count(cases, ko_lead) >= 2 AND regr_sxx(cases, ko_lead) > 0 AND regr_syy(cases, ko_lead) > 0 THEN regr_sxy(cases, ko_lead) / sqrt(regr_sxx(cases, ko_lead) * regr_syy(cases, ko_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, ko_lead) >= 2 AND regr_sxx(unit_cost, ko_lead) > 0 AND regr_syy(unit_cost, ko_lead) > 0 THEN regr_sxy(unit_cost, ko_lead) / sqrt(regr_sxx(unit_cost, ko_lead) * regr_syy(unit_cost, ko_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kp_lead' AS term, CASE WHEN regr_count(cases, kp_lead) >= 2 AND regr_sxx(cases, kp_lead) > 0 AND regr_syy(cases, kp_lead) > 0 THEN regr_sxy(cases, kp_lead) / sqrt(regr_sxx(cases, kp_lead) * regr_syy(cases, kp_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kp_lead) >= 2 AND regr_sxx(unit_cost, kp_lead) > 0 AND regr_syy(unit_cost, kp_lead) > 0 THEN regr_sxy(unit_cost, kp_lead) / sqrt(regr_sxx(unit_cost, kp_lead) * regr_syy(unit_cost, kp_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'kt_lead' AS term, CASE WHEN regr_count(cases, kt_lead) >= 2 AND regr_sxx(cases, kt_lead) > 0 AND regr_syy(cases, kt_lead) > 0 THEN regr_sxy(cases, kt_lead) / sqrt(regr_sxx(cases, kt_lead) * regr_syy(cases, kt_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, kt_lead) >= 2 AND regr_sxx(unit_cost, kt_lead) > 0 AND regr_syy(unit_cost, kt_lead) > 0 THEN regr_sxy(unit_cost, kt_lead) / sqrt(regr_sxx(unit_cost, kt_lead) * regr_syy(unit_cost, kt_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'ku_lead' AS term, CASE WHEN regr_count(cases, ku_lead) >= 2 AND regr_sxx(cases, ku_lead) > 0 AND regr_syy(cases, ku_lead) > 0 THEN regr_sxy(cases, ku_lead) / sqrt(regr_sxx(cases, ku_lead) * regr_syy(cases, ku_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, ku_lead) >= 2 AND regr_sxx(unit_cost, ku_lead) > 0 AND regr_syy(unit_cost, ku_lead) > 0 THEN regr_sxy(unit_cost, ku_lead) / sqrt(regr_sxx(unit_cost, ku_lead) * regr_syy(unit_cost, ku_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 's_lead' AS term, CASE WHEN regr_count(cases, s_lead) >= 2 AND regr_sxx(cases, s_lead) > 0 AND regr_syy(cases, s_lead) > 0 THEN regr_sxy(cases, s_lead) / sqrt(regr_sxx(cases, s_lead) * regr_syy(cases, s_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, s_lead) >= 2 AND regr_sxx(unit_cost, s_lead) > 0 AND regr_syy(unit_cost, s_lead) > 0 THEN regr_sxy(unit_cost, s_lead) / sqrt(regr_sxx(unit_cost, s_lead) * regr_syy(unit_cost, s_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sa_lead' AS term, CASE WHEN regr_count(cases, sa_lead) >= 2 AND regr_sxx(cases, sa_lead) > 0 AND regr_syy(cases, sa_lead) > 0 THEN regr_sxy(cases, sa_lead) / sqrt(regr_sxx(cases, sa_lead) * regr_syy(cases, sa_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, sa_lead) >= 2 AND regr_sxx(unit_cost, sa_lead) > 0 AND regr_syy(unit_cost, sa_lead) > 0 THEN regr_sxy(unit_cost, sa_lead) / sqrt(regr_sxx(unit_cost, sa_lead) * regr_syy(unit_cost, sa_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sb_lead' AS term, CASE WHEN regr_count(cases, sb_lead) >= 2 AND regr_sxx(cases, sb_lead) > 0 AND regr_syy(cases, sb_lead) > 0 THEN regr_sxy(cases, sb_lead) / sqrt(regr_sxx(cases, sb_lead) * regr_syy(cases, sb_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, sb_lead) >= 2 AND regr_sxx(unit_cost, sb_lead) > 0 AND regr_syy(unit_cost, sb_lead) > 0 THEN regr_sxy(unit_cost, sb_lead) / sqrt(regr_sxx(unit_cost, sb_lead) * regr_syy(unit_cost, sb_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sc_lead' AS term, CASE WHEN regr_count(cases, sc_lead) >= 2 AND regr_sxx(cases, sc_lead) > 0 AND regr_syy(cases, sc_lead) > 0 THEN regr_sxy(cases, sc_lead) / sqrt(regr_sxx(cases, sc_lead) * regr_syy(cases, sc_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, sc_lead) >= 2 AND regr_sxx(unit_cost, sc_lead) > 0 AND regr_syy(unit_cost, sc_lead) > 0 THEN regr_sxy(unit_cost, sc_lead) / sqrt(regr_sxx(unit_cost, sc_lead) * regr_syy(unit_cost, sc_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'sd_lead' AS term, CASE WHEN regr_count(cases, sd_lead) >= 2 AND regr_sxx(cases, sd_lead) > 0 AND regr_syy(cases, sd_lead) > 0 THEN regr_sxy(cases, sd_lead) / sqrt(regr_sxx(cases, sd_lead) * regr_syy(cases, sd_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, sd_lead) >= 2 AND regr_sxx(unit_cost, sd_lead) > 0 AND regr_syy(unit_cost, sd_lead) > 0 THEN regr_sxy(unit_cost, sd_lead) / sqrt(regr_sxx(unit_cost, sd_lead) * regr_syy(unit_cost, sd_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'total_lead' AS term, CASE WHEN regr_count(cases, total_lead) >= 2 AND regr_sxx(cases, total_lead) > 0 AND regr_syy(cases, total_lead) > 0 THEN regr_sxy(cases, total_lead) / sqrt(regr_sxx(cases, total_lead) * regr_syy(cases, total_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, total_lead) >= 2 AND regr_sxx(unit_cost, total_lead) > 0 AND regr_syy(unit_cost, total_lead) > 0 THEN regr_sxy(unit_cost, total_lead) / sqrt(regr_sxx(unit_cost, total_lead) * regr_syy(unit_cost, total_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'cases_lead' AS term, CASE WHEN regr_count(cases, cases_lead) >= 2 AND regr_sxx(cases, cases_lead) > 0 AND regr_syy(cases, cases_lead) > 0 THEN regr_sxy(cases, cases_lead) / sqrt(regr_sxx(cases, cases_lead) * regr_syy(cases, cases_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, cases_lead) >= 2 AND regr_sxx(unit_cost, cases_lead) > 0 AND regr_syy(unit_cost, cases_lead) > 0 THEN regr_sxy(unit_cost, cases_lead) / sqrt(regr_sxx(unit_cost, cases_lead) * regr_syy(unit_cost, cases_lead)) END AS r_unit_cost FROM k
UNION ALL
SELECT 'unit_cost_lead' AS term, CASE WHEN regr_count(cases, unit_cost_lead) >= 2 AND regr_sxx(cases, unit_cost_lead) > 0 AND regr_syy(cases, unit_cost_lead) > 0 THEN regr_sxy(cases, unit_cost_lead) / sqrt(regr_sxx(cases, unit_cost_lead) * regr_syy(cases, unit_cost_lead)) END AS r_cases, CASE WHEN regr_count(unit_cost, unit_cost_lead) >= 2 AND regr_sxx(unit_cost, unit_cost_lead) > 0 AND regr_syy(unit_cost, unit_cost_lead) > 0 THEN regr_sxy(unit_cost, unit_cost_lead) / sqrt(regr_sxx(unit_cost, unit_cost_lead) * regr_syy(unit_cost, unit_cost_lead)) END AS r_unit_cost FROM k

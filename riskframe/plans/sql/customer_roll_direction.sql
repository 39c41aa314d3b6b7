WITH b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
lv AS (SELECT application_id, CASE WHEN dpd90_6m > 0 THEN 3 WHEN dpd60_6m > 0 THEN 2 WHEN dpd30_6m > 0 THEN 1 ELSE 0 END AS r, CASE WHEN greatest(dpd90_12m - dpd90_6m, 0) > 0 THEN 3 WHEN greatest(dpd60_12m - dpd60_6m, 0) > 0 THEN 2 WHEN greatest(dpd30_12m - dpd30_6m, 0) > 0 THEN 1 ELSE 0 END AS e, (dpd90_6m IS NULL OR dpd60_6m IS NULL OR dpd30_6m IS NULL OR dpd90_12m IS NULL OR dpd60_12m IS NULL OR dpd30_12m IS NULL) AS nul FROM b_first)
SELECT application_id, CASE WHEN nul THEN NULL ELSE r END AS recent_level, CASE WHEN nul THEN NULL ELSE e END AS earlier_level,
 CASE WHEN nul THEN NULL WHEN r > e THEN 'worse' WHEN r < e THEN 'better' ELSE 'stable' END AS direction FROM lv

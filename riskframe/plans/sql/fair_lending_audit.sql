WITH people AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scored AS (SELECT DISTINCT * FROM model_scores WHERE run_id = 'lr_full_final' AND prob_bad IS NOT NULL),
joined AS (SELECT s.prob_bad < 0.049 AS ok, p.* FROM scored s JOIN people p USING (application_id)),
long AS (
  SELECT 'gender' AS attribute, nullif(lower(trim(gender)), '') AS level, ok, label FROM joined
  UNION ALL SELECT 'marital_status', nullif(lower(trim(marital_status)), ''), ok, label FROM joined
  UNION ALL SELECT 'age_band', CASE WHEN age IN (0, -3) THEN NULL WHEN age < 25 THEN 'Youth' WHEN age < 61 THEN 'Adults' WHEN age >= 61 THEN 'Seniors' END, ok, label FROM joined),
counts AS (
  SELECT attribute, level, count(*) AS n, count(*) FILTER (ok) AS approved, count(*) FILTER (label = 0) AS goods, count(*) FILTER (ok AND label = 0) AS good_ok
  FROM long GROUP BY ALL),
usual AS (SELECT DISTINCT ON (attribute) attribute, approved / n AS rate FROM counts WHERE level IS NOT NULL ORDER BY attribute, n DESC, level)
SELECT c.attribute, level, n, approved, approved / n AS approval_rate, goods, good_ok / nullif(goods, 0) AS good_approval_rate, approved / n / nullif(u.rate, 0) AS impact_ratio
FROM counts c LEFT JOIN usual u USING (attribute)

WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
k AS (SELECT range AS cutoff_no FROM range(1, 101)),
r AS (SELECT s.run_id, coalesce(m.model_type = 'logistic', false) AS lg, s.prob_bad, s.label FROM scored s LEFT JOIN model_runs m ON s.run_id = m.run_id),
g0 AS (SELECT DISTINCT run_id, lg FROM r),
c AS (SELECT g0.run_id, k.cutoff_no, CASE WHEN lg THEN 0.001 + (k.cutoff_no - 1) * (0.80 - 0.001) / 99 ELSE 0.01 + (k.cutoff_no - 1) * (0.99 - 0.01) / 99 END AS cutoff FROM g0, k),
m AS (SELECT c.run_id, c.cutoff_no, c.cutoff, count(*) FILTER (WHERE r.label = 1 AND r.prob_bad >= c.cutoff) AS tp, count(*) FILTER (WHERE r.label = 1) AS b,
  count(*) FILTER (WHERE r.label = 0 AND r.prob_bad < c.cutoff) AS tn, count(*) FILTER (WHERE r.label = 0) AS g FROM c JOIN r ON c.run_id = r.run_id GROUP BY 1, 2, 3),
sw AS (SELECT run_id, CAST(cutoff_no AS INTEGER) AS cutoff_no, cutoff, CASE WHEN (b) = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (b) END AS sensitivity, CASE WHEN (g) = 0 THEN NULL ELSE CAST(tn AS DOUBLE) / (g) END AS specificity, CASE WHEN (b + g) = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / (b + g) END AS accuracy FROM m),
gp AS (SELECT *, abs(sensitivity - specificity) AS gap FROM sw WHERE sensitivity IS NOT NULL AND specificity IS NOT NULL),
bb AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY gap, cutoff_no) = 1 AS is_best FROM gp)
SELECT run_id, cutoff_no, cutoff, gap, is_best FROM bb WHERE is_best OR gap <= 0.04

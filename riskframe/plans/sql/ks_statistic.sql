WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
c AS (SELECT run_id, prob_bad, count(*) FILTER (WHERE label = 1) AS bads, count(*) FILTER (WHERE label = 0) AS goods FROM scored GROUP BY 1, 2),
r AS (SELECT run_id, prob_bad, sum(bads) OVER (PARTITION BY run_id ORDER BY prob_bad DESC) AS cb, sum(goods) OVER (PARTITION BY run_id ORDER BY prob_bad DESC) AS cg,
  sum(bads) OVER (PARTITION BY run_id) AS b, sum(goods) OVER (PARTITION BY run_id) AS g FROM c),
roc AS (SELECT run_id, prob_bad AS threshold, CASE WHEN (b) = 0 THEN NULL ELSE CAST(cb AS DOUBLE) / (b) END AS tpr, CASE WHEN (g) = 0 THEN NULL ELSE CAST(cg AS DOUBLE) / (g) END AS fpr FROM r),
d AS (SELECT *, tpr - fpr AS d FROM roc WHERE tpr IS NOT NULL AND fpr IS NOT NULL),
m AS (SELECT run_id, max(d) AS ks FROM d GROUP BY 1)
SELECT m.run_id, greatest(m.ks, 0) AS ks, max(d.threshold) AS ks_threshold FROM m JOIN d ON m.run_id = d.run_id AND d.d = m.ks GROUP BY m.run_id, m.ks

WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
cm AS (SELECT run_id, count(*) FILTER (WHERE label = 1 AND prob_bad >= 0.05) AS tp, count(*) FILTER (WHERE label = 1 AND prob_bad < 0.05) AS fn,
 count(*) FILTER (WHERE label = 0 AND prob_bad < 0.05) AS tn, count(*) FILTER (WHERE label = 0 AND prob_bad >= 0.05) AS fp FROM scored GROUP BY run_id),
m AS (SELECT run_id, tp + fn + tn + fp AS n, CASE WHEN (tp + fn + tn + fp) = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / (tp + fn + tn + fp) END AS accuracy, CASE WHEN (tp + fn) = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS sensitivity, CASE WHEN (tn + fp) = 0 THEN NULL ELSE CAST(tn AS DOUBLE) / (tn + fp) END AS specificity, CASE WHEN (tp + fp) = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision, CASE WHEN (tn + fn) = 0 THEN NULL ELSE CAST(tn AS DOUBLE) / (tn + fn) END AS npv, CASE WHEN (tp + fn + tn + fp) = 0 THEN NULL ELSE CAST(tp + fn AS DOUBLE) / (tp + fn + tn + fp) END AS prevalence, CASE WHEN ((tp + fn + tn + fp) * (tp + fn + tn + fp)) = 0 THEN NULL ELSE CAST((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp) AS DOUBLE) / ((tp + fn + tn + fp) * (tp + fn + tn + fp)) END AS pe FROM cm)
SELECT run_id, n, accuracy, sensitivity, specificity, precision, npv, prevalence, (sensitivity + specificity) / 2 AS balanced_accuracy,
 CASE WHEN 1 - pe = 0 THEN NULL ELSE (accuracy - pe) / (1 - pe) END AS kappa FROM m

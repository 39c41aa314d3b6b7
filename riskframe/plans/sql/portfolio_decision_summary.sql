WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
rows AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
lab AS (SELECT r.*, a.label, b.outstanding_balance AS ead, r.prob_bad * b.outstanding_balance * 0.7 AS el FROM rows r LEFT JOIN a_first a ON r.application_id = a.application_id LEFT JOIN b_first b ON r.application_id = b.application_id)
SELECT run_id, count(*) AS n, 1 - CAST(count(*) FILTER (WHERE prob_bad >= 0.049) AS DOUBLE) / count(*) AS approval_rate,
 100.0 * count(*) FILTER (WHERE label IS NOT NULL AND (prob_bad >= 0.049) <> (label = 1)) / nullif(count(*) FILTER (WHERE label IS NOT NULL), 0) AS misclassified_pct,
 coalesce(sum(el), 0) AS total_el, coalesce(sum(el) FILTER (WHERE label = 1), 0) AS defaulter_el,
 coalesce(sum(0.7 * ead) FILTER (WHERE label = 1 AND prob_bad >= 0.049), 0) AS loss_avoided FROM lab GROUP BY run_id

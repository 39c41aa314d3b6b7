WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
rows AS (SELECT DISTINCT * FROM model_scores WHERE run_id = 'lr_full_final' AND prob_bad IS NOT NULL),
lab AS (SELECT r.*, a.label, b.outstanding_balance AS ead FROM rows r LEFT JOIN a_first a ON r.application_id = a.application_id LEFT JOIN b_first b ON r.application_id = b.application_id),
x AS (SELECT *, CASE WHEN label = 1 AND ead IS NOT NULL THEN 0.7 * ead END AS loss, prob_bad >= 0.049 AS rej FROM lab WHERE label IS NOT NULL)
SELECT count(*) FILTER (WHERE label = 1) AS defaults, avg(loss) AS avg_loss_per_default, coalesce(sum(loss) FILTER (WHERE rej), 0) AS loss_avoided, coalesce(sum(loss) FILTER (WHERE NOT rej), 0) AS loss_remaining,
 count(*) FILTER (WHERE rej AND label = 0) AS goods_lost, count(*) FILTER (WHERE NOT rej AND label = 1) AS bads_approved FROM x

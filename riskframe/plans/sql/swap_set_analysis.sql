WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
latest AS (SELECT run_id, application_id, prob_bad FROM (SELECT *, row_number() OVER (PARTITION BY run_id, application_id ORDER BY scored_at DESC, prob_bad DESC) AS rn FROM model_scores WHERE prob_bad IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT o.run_id, f.prob_bad >= 0.049 AS fr, o.prob_bad >= 0.049 AS rr, a.label, coalesce(b.outstanding_balance, 0) AS ead
  FROM latest o JOIN latest f ON f.application_id = o.application_id AND f.run_id = 'lr_full_final' AND o.run_id <> 'lr_full_final'
  JOIN a_first a ON a.application_id = o.application_id AND a.label IS NOT NULL LEFT JOIN b_first b ON b.application_id = o.application_id),
grid AS (SELECT run_id, fr, rr FROM (SELECT DISTINCT run_id FROM pairs), (VALUES (true), (false)) x(fr), (VALUES (true), (false)) y(rr))
SELECT g.run_id, CASE WHEN g.fr THEN 'reject' ELSE 'approve' END AS final_decision, CASE WHEN g.rr THEN 'reject' ELSE 'approve' END AS run_decision,
  count(p.label) AS n, count(*) FILTER (p.label = 1) AS bads, CASE WHEN count(p.label) > 0 THEN count(*) FILTER (p.label = 1) / count(p.label) END AS bad_rate,
  coalesce(sum(0.7::DOUBLE * p.ead) FILTER (p.label = 1), 0) AS default_loss
FROM grid g LEFT JOIN pairs p ON g.run_id = p.run_id AND g.fr = p.fr AND g.rr = p.rr GROUP BY g.run_id, g.fr, g.rr

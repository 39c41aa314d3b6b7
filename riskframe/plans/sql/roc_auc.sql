WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
c AS (SELECT run_id, prob_bad, count(*) FILTER (WHERE label = 1) AS bads, count(*) FILTER (WHERE label = 0) AS goods FROM scored GROUP BY 1, 2),
r AS (SELECT *, sum(goods) OVER (PARTITION BY run_id ORDER BY prob_bad ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - goods AS below FROM c)
SELECT run_id, sum(bads) AS n_bad, sum(goods) AS n_good, CASE WHEN sum(bads) > 0 AND sum(goods) > 0 THEN sum(bads * (below + 0.5 * goods)) / (sum(bads) * sum(goods)) END AS auc FROM r GROUP BY run_id

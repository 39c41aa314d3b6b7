WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
s AS (SELECT m.run_id, m.prob_bad, a.label, a.loaded_at, r.trained_at FROM (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL) m JOIN model_runs r USING (run_id) JOIN a_first a USING (application_id)),
t AS (SELECT run_id, prob_bad, row_number() OVER (PARTITION BY run_id ORDER BY prob_bad) AS rank, count(*) OVER (PARTITION BY run_id) AS n, min(prob_bad) OVER (PARTITION BY run_id) AS least FROM s WHERE loaded_at < trained_at AND label IS NOT NULL),
cuts AS (SELECT DISTINCT run_id, prob_bad AS cut FROM t JOIN range(1, 10) j(j) ON rank = (j * n + 9) // 10 WHERE prob_bad > least),
placed AS (SELECT s.*, (SELECT count(*) FROM cuts c WHERE c.run_id = s.run_id AND c.cut <= s.prob_bad) AS bin FROM s),
train AS (SELECT run_id, bin, count(*) AS n FROM placed WHERE loaded_at < trained_at AND label IS NOT NULL GROUP BY ALL),
later AS (SELECT run_id, CAST(date_trunc('month', loaded_at) AS DATE) AS month, bin, count(*) AS n FROM placed WHERE loaded_at >= trained_at GROUP BY ALL),
sums AS (SELECT run_id, month, sum(n) AS n_window FROM later GROUP BY ALL),
bins AS (SELECT run_id, bin, n, sum(n) OVER (PARTITION BY run_id) AS n_training FROM train)
SELECT s.run_id, s.month, coalesce(max(b.n_training), 0)::BIGINT AS n_training, s.n_window::BIGINT AS n_window,
  sum((greatest(coalesce(l.n, 0) / s.n_window, 0.0001) - greatest(b.n / b.n_training, 0.0001)) * ln(greatest(coalesce(l.n, 0) / s.n_window, 0.0001) / greatest(b.n / b.n_training, 0.0001))) AS psi
FROM sums s LEFT JOIN bins b USING (run_id) LEFT JOIN later l ON l.run_id = s.run_id AND l.month = s.month AND l.bin = b.bin
GROUP BY s.run_id, s.month, s.n_window

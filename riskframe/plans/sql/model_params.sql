WITH e AS (SELECT run_id, model_type, trim(unnest(string_split(params, ';'))) AS entry, generate_subscripts(string_split(params, ';'), 1) AS pos FROM model_runs),
p AS (SELECT run_id, model_type, pos, CASE WHEN strpos(entry, '=') > 0 THEN trim(substr(entry, 1, strpos(entry, '=') - 1)) ELSE entry END AS param,
 CASE WHEN strpos(entry, '=') > 0 THEN trim(substr(entry, strpos(entry, '=') + 1)) END AS value FROM e WHERE entry <> '')
SELECT run_id, model_type, param, value FROM (SELECT *, row_number() OVER (PARTITION BY run_id, param ORDER BY pos DESC) AS rn FROM p) WHERE rn = 1

"""DuckDB SQL equivalents of the `evaluation` queries that do not require iterative fitting."""

from clickframe.queries.common_sql import decimal, trim


def _clip_probability_sql(p: str, margin: str = "1e-6") -> str:
    return f"CASE WHEN {p} IS NULL OR isnan({p}) THEN 0.5 ELSE least(greatest({p}, {margin}), 1 - {margin}) END"


def _logit(score: str) -> str:
    return f"ln(({score}) / (1 - ({score})))"


def _sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


_VALID = (
    f"(SELECT DISTINCT *, {_clip_probability_sql('p')} AS score FROM valid_predictions)"
)
_LOSS = "-ln(CASE WHEN y = 1 THEN score ELSE 1 - score END)"
_WLL = f"coalesce((avg({_LOSS}) FILTER (y = 1) + avg({_LOSS}) FILTER (y != 1)) / 2, avg({_LOSS}))"
_SHARED = f"""(SELECT id, a.y, a.p AS p_seq, b.p AS p_trees, a.score AS s_seq, b.score AS s_trees
               FROM {_VALID} a JOIN {_VALID} b USING (id)
               WHERE a.model_name = 'seq_net' AND b.model_name = 'trees_a')"""
_FOLD_MEANS = """(SELECT model_name, id, CAST(count(*) AS INTEGER) AS n_folds, avg(p) AS p_mean
                  FROM (SELECT DISTINCT * FROM test_predictions WHERE isfinite(p)) GROUP BY ALL)"""


def _metrics_sql(rows: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n, count(*) FILTER (y = 1) AS positives,
        CASE WHEN positives IN (0, n) THEN 0 ELSE avg(precision_at) FILTER (y = 1) END AS ap, {_WLL} AS wll,
        0.5 * ap + 0.5 / (1 + wll) AS composite, avg({_LOSS}) AS log_loss,
        (sum(place) FILTER (y = 1) - positives * (positives + 1) / 2)
            / nullif(positives * (n - positives), 0) AS roc_auc
    FROM (SELECT *, avg(CAST(y = 1 AS INTEGER)) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS precision_at,
              rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS place
          FROM {rows})
    GROUP BY {group_keys}"""


def _best_candidate_sql(cost: str) -> str:
    return f"grid_no = (SELECT min(grid_no) FROM grid WHERE {cost} <= (SELECT min({cost}) FROM grid) + 1e-12)"


MODEL_SCORES = _metrics_sql(_VALID, "model_name")

FOLD_METRICS = f"""
SELECT model_name, fold, n, positives / n AS click_rate, n_unscored, min_p, max_p, ap, wll, composite, log_loss,
    roc_auc, overall_composite
FROM ({_metrics_sql(_VALID, "model_name, fold")})
    JOIN (SELECT model_name, composite AS overall_composite FROM ({MODEL_SCORES})) USING (model_name)
    JOIN (SELECT model_name, fold, count(*) FILTER (p IS NULL OR isnan(p)) AS n_unscored,
              min(p) FILTER (NOT isnan(p)) AS min_p, max(p) FILTER (NOT isnan(p)) AS max_p
          FROM {_VALID} GROUP BY ALL) USING (model_name, fold)"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, dense_rank() OVER above AS point_no, score AS threshold, count(*) OVER above AS n_above,
    count(*) FILTER (y = 1) OVER above AS positives_above, positives_above / n_above AS precision_at,
    positives_above / nullif(count(*) FILTER (y = 1) OVER (PARTITION BY model_name), 0) AS recall_at
FROM {_VALID} WINDOW above AS (PARTITION BY model_name ORDER BY score DESC)"""

MODEL_RANK_CORRELATION = f"""
WITH ranked AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.y != b.y AS conflicting,
        rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM {_VALID} a JOIN {_VALID} b ON a.id = b.id AND a.model_name < b.model_name
    WINDOW by_a AS (PARTITION BY a.model_name, b.model_name ORDER BY a.score),
        by_b AS (PARTITION BY a.model_name, b.model_name ORDER BY b.score)
)
SELECT model_a, model_b, count(*) AS n_common, count(*) FILTER (conflicting) AS n_label_conflicts,
    CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rho
FROM ranked GROUP BY ALL"""

TEMPERATURE_SEARCH = f"""
WITH grid AS (
    SELECT model_name, CAST(step AS INTEGER) AS grid_no, temperature, {_WLL} AS wll
    FROM (SELECT model_name, y, step, 5e-1 + 5e-2 * step AS temperature,
              {_clip_probability_sql(_sigmoid(_logit("score") + " / temperature"), "1e-9")} AS score
          FROM (SELECT *, unnest(range(51)) AS step FROM {_VALID}))
    GROUP BY ALL
)
SELECT * EXCLUDE (lowest),
    grid_no = min(grid_no) FILTER (wll <= lowest + 1e-12) OVER (PARTITION BY model_name) AS is_best
FROM (SELECT *, min(wll) OVER (PARTITION BY model_name) AS lowest FROM grid)"""

LINEAR_BLEND_SEARCH = f"""
WITH grid AS (
    SELECT CAST(step AS INTEGER) AS grid_no, step / 20 AS tree_weight, count(*) AS n, avg({_LOSS}) AS log_loss
    FROM (SELECT *, step / 20 * {_clip_probability_sql("p_trees", "0")} + (1 - step / 20) * {_clip_probability_sql("p_seq", "0")} AS blend,
              {_clip_probability_sql("blend", "1e-7")} AS score
          FROM (SELECT *, unnest(range(21)) AS step FROM {_SHARED}))
    GROUP BY step
)
SELECT *, {_best_candidate_sql("log_loss")} AS is_best FROM grid"""

_LOGIT_BLENDS = f"""(
    SELECT *, {_sigmoid(f"step / 40 * {_logit('s_seq')} + (1 - step / 40) * {_logit('s_trees')}")} AS blend,
        {_clip_probability_sql("blend")} AS score
    FROM (SELECT *, unnest(range(41)) AS step FROM {_SHARED}))"""

LOGIT_BLEND_SEARCH = f"""
WITH grid AS (
    SELECT CAST(step AS INTEGER) AS grid_no, step / 40 AS seq_weight, n, ap, wll, composite
    FROM ({_metrics_sql(_LOGIT_BLENDS, "step")})
)
SELECT *, {_best_candidate_sql("-composite")} AS best_composite, {_best_candidate_sql("-ap")} AS best_ap,
    {_best_candidate_sql("wll")} AS best_wll
FROM grid"""

ROBUST_BLEND_WEIGHT = f"""
WITH blends AS (
    SELECT *, max(composite) FILTER (grid_no = 40) OVER () AS composite_seq,
        max(composite) FILTER (grid_no = 0) OVER () AS composite_trees,
        (SELECT rho FROM ({MODEL_RANK_CORRELATION}) WHERE model_a = 'seq_net' AND model_b = 'trees_a') AS rho
    FROM ({LOGIT_BLEND_SEARCH})
), penalised AS (
    SELECT *, coalesce(5 * greatest(0, 1 - rho) / sqrt(n), 0) AS penalty FROM blends
), grid AS (
    SELECT *, penalty * pow(seq_weight - CAST(composite_seq > composite_trees AS INTEGER), 2) - composite AS cost
    FROM penalised WHERE grid_no BETWEEN 4 AND 36
), choice AS (
    SELECT composite + 1e-6 < greatest(composite_seq, composite_trees) AS fell_back,
        CASE WHEN NOT fell_back THEN grid_no WHEN composite_seq >= composite_trees THEN 40 ELSE 0 END AS chosen
    FROM grid WHERE {_best_candidate_sql("cost")}
)
SELECT n, composite_seq, composite_trees, rho, penalty, seq_weight, fell_back, ap, wll, composite
FROM choice JOIN penalised ON grid_no = chosen"""

CALIBRATED_SUBMISSION = f"""
SELECT *, CASE WHEN n_folds > 0 THEN {_sigmoid(_logit(_clip_probability_sql("p_mean")) + " / temperature")} END AS clicked
FROM (SELECT line_no, t.id, coalesce(n_folds, 0) AS n_folds, p_mean,
          coalesce((SELECT temperature FROM ({TEMPERATURE_SEARCH}) WHERE is_best AND model_name = 'trees_a'), 1)
              AS temperature
      FROM submission_template t LEFT JOIN {_FOLD_MEANS} m ON t.id = m.id AND m.model_name = 'trees_a')"""

ROBUST_BLEND_SUBMISSION = f"""
SELECT *, {_sigmoid(f"seq_weight * {_logit('p_seq')} + (1 - seq_weight) * {_logit('p_trees')}")} AS clicked
FROM (SELECT line_no, t.id, {_clip_probability_sql("a.p_mean")} AS p_seq, {_clip_probability_sql("b.p_mean")} AS p_trees,
          (SELECT seq_weight FROM ({ROBUST_BLEND_WEIGHT})) AS seq_weight
      FROM submission_template t LEFT JOIN {_FOLD_MEANS} a ON t.id = a.id AND a.model_name = 'seq_net'
          LEFT JOIN {_FOLD_MEANS} b ON t.id = b.id AND b.model_name = 'trees_a')"""

MEAN_BLEND_SUBMISSION = f"""
SELECT line_no, id, CAST(count(p_mean) AS INTEGER) AS n_models, avg(p_mean) AS clicked
FROM submission_template LEFT JOIN {_FOLD_MEANS} USING (id) GROUP BY line_no, id"""

POSITIONAL_SUBMISSION = f"""
WITH entries AS (
    SELECT row_number() OVER (ORDER BY id) AS row_no, p_mean FROM {_FOLD_MEANS} WHERE model_name = 'seq_net'
)
SELECT line_no, id, row_no, coalesce(p_mean, (SELECT avg(p_mean) FROM entries), 1e-1) AS clicked,
    p_mean IS NULL AS is_padded
FROM (SELECT line_no, id, row_number() OVER (ORDER BY line_no) AS row_no FROM submission_template)
    LEFT JOIN entries USING (row_no)"""

_HEAD = r"'VER: (\S+) \| SEED: ([0-9]{1,18})'"

RUN_LOG_LEADERBOARD = f"""
WITH lines AS (
    SELECT *, max(line_no) FILTER (regexp_full_match(text, {_HEAD}) OR regexp_full_match(text, '=+'))
        OVER (PARTITION BY log_name ORDER BY line_no) AS edge_no
    FROM (SELECT DISTINCT log_name, line_no, {trim("line_text")} AS text FROM run_log WHERE line_text IS NOT NULL)
), runs AS (
    SELECT log_name, edge_no, arg_min(text, line_no) AS head,
        regexp_extract(arg_max(text, line_no) FILTER (starts_with(text, 'T_')), '=(.*)', 1) AS stated
    FROM lines GROUP BY log_name, edge_no
), results AS (
    SELECT *, string_split(regexp_extract(text, '=([^|]*)', 1), '/') AS cells
    FROM lines JOIN runs USING (log_name, edge_no)
    WHERE regexp_full_match(head, {_HEAD}) AND regexp_matches(text, '^[A-Z]') AND contains(text, 'AP/WLL/SC')
        AND len(cells) = 3
)
SELECT log_name, line_no, regexp_extract(head, {_HEAD}, 1) AS version_name,
    CAST(regexp_extract(head, {_HEAD}, 2) AS BIGINT) AS seed, regexp_extract(text, '^[A-Z]+') AS model_tag,
    {decimal("cells[1]")} AS ap, {decimal("cells[2]")} AS wll, {decimal("cells[3]")} AS score,
    {decimal("stated")} AS temperature,
    CASE WHEN score IS NOT NULL THEN rank() OVER (PARTITION BY version_name ORDER BY score DESC) END AS rank_no
FROM results"""

"""DuckDB reference SQL for the queries in `logs`."""

from shadowsift.queries.common_sql import (
    HEADER_NAMES,
    WITH_HIT_COUNTS,
    is_finite_sql,
    p_value,
    stddev_pop_sql,
    zscore_sql,
)

_VOTE_CONDITION = "hits > 0.8 * (n_trials - 1)"
_PROPORTION_Z = "(hits - n_trials / 2) / sqrt(n_trials / 4)"
_EXTREME_Z_MAGNITUDE = (
    "sqrt(greatest(hits, n_trials - hits) / nullif(least(hits, n_trials - hits), 0))"
)

_WITH_DECISIONS = f"""{WITH_HIT_COUNTS}, decided AS (
        SELECT *, if(rule_name = 'vote', {_VOTE_CONDITION}, {_PROPORTION_Z} > 2.575829) AS important,
               important AND round_no = last_round AS selected
        FROM counts
        JOIN (SELECT run_id, dataset, rule_name FROM selection_runs) USING (run_id)
        JOIN (SELECT run_id, max(round_no) AS last_round FROM rounds GROUP BY run_id) USING (run_id)
    )"""

MAX_SHADOWS = f"""{WITH_HIT_COUNTS}
    SELECT run_id, round_no, trial_no, max_shadow, min(col_no) FILTER (importance = max_shadow) AS col_no,
           count(*) AS n_shadows
    FROM marked WHERE is_shadow GROUP BY run_id, round_no, trial_no, max_shadow"""

IMPORTANCE_RANKS = f"""{WITH_HIT_COUNTS}
    SELECT *, row_number() OVER (PARTITION BY run_id, round_no, trial_no
                                 ORDER BY importance DESC, col_no, is_shadow)::INT AS rank_no
    FROM log"""

HITS = f"{WITH_HIT_COUNTS} SELECT run_id, round_no, trial_no, col_no, importance, max_shadow FROM marked WHERE hit"

HIT_COUNTS = f"{WITH_HIT_COUNTS} SELECT * FROM counts"

HIT_INDICATORS = f"""{WITH_HIT_COUNTS}, slots AS (
        SELECT run_id, round_no, col_no, slot::INT AS slot, (slot > n_trials - hits)::INT AS hit
        FROM (SELECT *, unnest(range(1, n_trials + 1)) AS slot FROM counts)
    )
    SELECT *, {zscore_sql("hit", "OVER (PARTITION BY run_id, round_no, col_no)")} AS z FROM slots"""

IMPORTANCE_SUMMARY = f"""{WITH_HIT_COUNTS}, shadows AS (
        SELECT run_id, round_no, avg(importance) AS m, {stddev_pop_sql("importance")} AS s FROM log WHERE is_shadow GROUP BY ALL
    )
    SELECT run_id, round_no, col_no, count(*) AS n, avg(importance) AS mean, {stddev_pop_sql("importance")} AS stddev,
           (avg(importance) - m) / nullif(s, 0) AS z
    FROM log LEFT JOIN shadows USING (run_id, round_no) WHERE NOT is_shadow GROUP BY run_id, round_no, col_no, m, s"""

VOTE_DECISIONS = f"{WITH_HIT_COUNTS} SELECT *, if({_VOTE_CONDITION}, 'important', 'unimportant') AS decision FROM counts"

EXTREME_DECISIONS = f"""{WITH_HIT_COUNTS}
    SELECT *, {p_value("z")} AS p_value, if(p_value < 0.01, 'important', 'unimportant') AS decision
    FROM (SELECT *, if(2 * hits >= n_trials, -1, 1) * {_EXTREME_Z_MAGNITUDE} AS z FROM counts)"""

PROPORTION_DECISIONS = f"""{WITH_HIT_COUNTS}
    SELECT *, {p_value("z")} AS p_value, if(z > 0 AND p_value < 0.01, 'important', 'unimportant') AS decision
    FROM (SELECT *, {_PROPORTION_Z} AS z FROM counts)"""

BINOMIAL_DECISIONS = f"""{WITH_HIT_COUNTS}
    SELECT *, least(1, 2 * list_sum([exp(lgamma(n_trials + 1) - lgamma(k + 1) - lgamma(n_trials - k + 1)
                                         - n_trials * ln(2))
                                     FOR k IN range(least(hits, n_trials - hits) + 1)])) AS p_value,
           CASE WHEN p_value >= 0.01 THEN 'tentative' WHEN 2 * hits > n_trials THEN 'important' ELSE 'unimportant'
           END AS decision
    FROM counts"""

RULE_AGREEMENT = f"""{WITH_HIT_COUNTS}
    SELECT n_trials, {_VOTE_CONDITION} AS by_vote, {_PROPORTION_Z} > 2.575829 AS by_proportion,
           coalesce({_EXTREME_Z_MAGNITUDE} > 2.575829, false) AS by_extreme,
           count(*) AS n_cases, count(DISTINCT run_id) AS n_runs
    FROM counts GROUP BY ALL"""

VOTES_BY_RATIO = f"""{WITH_HIT_COUNTS}
    SELECT run_id, round_no, ratio_pct, count(*) FILTER (100 * hits > ratio_pct * (n_trials - 1)) AS n_important,
           n_important = count(*) FILTER (hits > 0) AS converged
    FROM (SELECT *, unnest([50, 60, 70, 80, 90, 100]) AS ratio_pct FROM rounds)
    LEFT JOIN counts USING (run_id, round_no, n_trials) GROUP BY run_id, round_no, ratio_pct"""

ROUND_SUMMARIES = f"""{_WITH_DECISIONS}
    SELECT run_id, round_no, count(col_no) AS n_features, count(*) FILTER (hits > 0) AS n_hit,
           count(*) FILTER (important) AS n_important, n_hit - n_important AS n_unimportant,
           n_hit = n_important AS converged
    FROM rounds LEFT JOIN decided USING (run_id, round_no)
    WHERE run_id IN (SELECT run_id FROM selection_runs) GROUP BY run_id, round_no"""

SELECTED_NAMES = f"""{_WITH_DECISIONS}
    SELECT run_id, col_no, round_no, feature
    FROM decided LEFT JOIN ({HEADER_NAMES}) USING (dataset, col_no) WHERE selected"""

SELECTION_FREQUENCIES = f"""{_WITH_DECISIONS}
    SELECT dataset, col_no, count(DISTINCT run_id) AS n_offered, count(*) FILTER (selected) AS n_selected,
           n_selected / n_offered AS share
    FROM decided GROUP BY dataset, col_no"""

SELECTED_FEATURE_CELLS = f"""{_WITH_DECISIONS}, latest AS (
        SELECT unit_id, run_id FROM selection_runs WHERE dataset = 'cells'
        QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY started_at DESC, run_id DESC) = 1
    )
    SELECT DISTINCT row_id, unit_id, col_no, reading, received_at
    FROM cells JOIN latest USING (unit_id) LEFT JOIN (SELECT * FROM decided WHERE selected) USING (run_id, col_no)
    WHERE col_no = 9 OR selected"""

TRIAL_ERRORS = f"""
    SELECT run_id, round_no, trial_no, count(*) FILTER (usable) AS n_rows, count(*) FILTER (NOT usable) AS n_skipped,
           sqrt(avg(pow(label - prediction, 2)) FILTER (usable)) AS rmse
    FROM (SELECT DISTINCT *, {is_finite_sql("label")} AND {is_finite_sql("prediction")} AS usable FROM holdout_scores)
    GROUP BY run_id, round_no, trial_no"""

ROUND_ERRORS = f"""
    SELECT *, rmse_mean / nullif(first(rmse_mean) OVER (PARTITION BY run_id ORDER BY round_no), 0) AS ratio_to_first
    FROM (SELECT run_id, round_no, count(*) AS n_trials, avg(rmse) AS rmse_mean, {stddev_pop_sql("rmse")} AS rmse_stddev
          FROM ({TRIAL_ERRORS}) WHERE n_rows > 0 GROUP BY run_id, round_no)"""

TRIAL_AUDIT = f"""
    WITH trials AS (
        SELECT run_id, round_no, trial_no, count(*) FILTER (NOT good) AS n_bad,
               count(*) FILTER (good AND NOT is_shadow) AS n_real, count(*) FILTER (good AND is_shadow) AS n_shadow,
               2 * count(DISTINCT col_no) FILTER (good) - count(*) FILTER (good) AS n_unpaired,
               sum(importance) FILTER (good) AS total,
               list((col_no, is_shadow, importance) ORDER BY col_no, is_shadow) FILTER (good) AS content
        FROM (SELECT DISTINCT *, {is_finite_sql("importance")} AS good FROM trial_scores) GROUP BY run_id, round_no, trial_no
    )
    SELECT * EXCLUDE (content),
           (SELECT min(earlier.trial_no) FROM trials earlier
            WHERE earlier.run_id = trials.run_id AND earlier.round_no = trials.round_no
              AND earlier.trial_no < trials.trial_no AND earlier.content = trials.content) AS same_as
    FROM trials"""

ACTIVE_SET_AUDIT = f"""{_WITH_DECISIONS}, sets AS (
        SELECT run_id, round_no, coalesce(list(col_no) FILTER (col_no IS NOT NULL), []) AS active,
               coalesce(list(col_no) FILTER (important), []) AS survivors
        FROM rounds LEFT JOIN decided USING (run_id, round_no)
        WHERE run_id IN (SELECT run_id FROM selection_runs) GROUP BY run_id, round_no
    ), steps AS (
        SELECT later.*, earlier.survivors AS expected,
               if(expected IS NULL, NULL, len(list_intersect(later.active, expected))) AS n_shared
        FROM sets later
        LEFT JOIN sets earlier ON earlier.run_id = later.run_id AND earlier.round_no = later.round_no - 1
    )
    SELECT run_id, round_no, len(active) AS n_active, len(expected) AS n_expected,
           n_expected - n_shared AS n_missing, n_active - n_shared AS n_unexpected
    FROM steps WHERE round_no > 1"""

RESTART_POINTS = f"""{WITH_HIT_COUNTS}, widths AS (
        SELECT run_id, round_no, count(DISTINCT col_no) AS n_columns FROM log GROUP BY ALL
    ), planned AS (
        SELECT run_id, coalesce(round_no, 1) AS round_no, coalesce(n_columns, 0) AS n_columns,
               unnest(range(1, n_trials + 1))::INT AS trial_no
        FROM selection_runs LEFT JOIN widths USING (run_id)
    ), checked AS (
        SELECT *, coalesce(n_logged = 2 * n_columns, false) AS complete
        FROM planned
        LEFT JOIN (SELECT run_id, round_no, trial_no, count(*) AS n_logged FROM log GROUP BY ALL)
        USING (run_id, round_no, trial_no)
    )
    SELECT run_id, round_no, n_columns, count(*) FILTER (complete) AS n_complete,
           min(trial_no) FILTER (NOT complete) AS next_trial
    FROM checked GROUP BY run_id, round_no, n_columns HAVING next_trial IS NOT NULL"""

REPORT_COUNTS = f"""{_WITH_DECISIONS}
    SELECT run_id,
           (SELECT count(*) FROM rounds WHERE run_id = runs.run_id) AS n_rounds,
           (SELECT count(*) FROM log WHERE run_id = runs.run_id) AS n_importances,
           (SELECT count(*) FROM marked WHERE run_id = runs.run_id AND hit) AS n_hits,
           (SELECT count(*) FROM decided WHERE run_id = runs.run_id) AS n_decisions,
           (SELECT count(*) FROM decided WHERE run_id = runs.run_id AND selected) AS n_selected
    FROM selection_runs runs"""

"""DuckDB SQL fragments shared by the reference implementations of several queries."""

from shadowsift.sources.plant_tables import MEASURES

_NUMBER_PATTERN = (
    r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity"
)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and tabs from `expr`."""
    return f"trim({expr}, ' ' || chr(9))"


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is finite and never evaluates to null."""
    return f"coalesce(isfinite({expr}), false)"


def stddev_pop_sql(expr: str, window: str = "") -> str:
    """Return SQL for the population standard deviation, which is exactly 0 when all values are equal."""
    return f"CASE WHEN min({expr}) {window} = max({expr}) {window} THEN 0 ELSE stddev_pop({expr}) {window} END"


def zscore_sql(expr: str, window: str) -> str:
    """Return SQL for the z-score of `expr` over `window`."""
    return (
        f"({expr} - avg({expr}) {window}) / nullif({stddev_pop_sql(expr, window)}, 0)"
    )


def p_value(z: str) -> str:
    """Return SQL for the two-sided normal p-value of `z`, using the power series of the error function."""
    x = f"(abs({z}) / sqrt(2))"
    term = f"exp(-{x} * {x} + (2 * k + 1) * ln({x}) - lgamma(k + 1.5))"
    return f"CASE WHEN {x} = 0 THEN 1 WHEN {x} > 6 THEN 0 ELSE 1 - list_sum([{term} FOR k IN range(150)]) END"


def parse_lines_sql(table: str) -> str:
    """Return SQL that splits the non-blank lines of `table` into `fields`, with per-field errors in `faults`."""
    return f"""
        SELECT *, [CASE WHEN field = '' THEN 'empty'
                        WHEN NOT regexp_full_match(field, '{_NUMBER_PATTERN}') THEN 'not_numeric'
                        WHEN NOT {is_finite_sql("try_cast(field AS DOUBLE)")} THEN 'not_finite'
                   END FOR field IN fields] AS faults
        FROM (SELECT *, [{trim_sql("field")} FOR field IN string_split(line, ',')] AS fields
              FROM {table} WHERE {trim_sql("line")} <> '')"""


HEADER_FIELDS = f"""
    SELECT dataset, has_timestamp, [{trim_sql("name")} FOR name IN string_split(lines[-1], ',')] AS names
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(header_text, '\\r?\\n') IF {trim_sql("line")} <> ''] AS lines
          FROM header_files)"""

HEADER_NAMES = f"""
    SELECT dataset, (place - has_timestamp::INT)::INT AS col_no, names[place] AS feature,
           CASE WHEN place = len(names) THEN 'label' ELSE 'predictor' END AS role
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM ({HEADER_FIELDS}))
    WHERE place > has_timestamp::INT"""

OBSERVATION_CELLS = f"""
    SELECT *, CASE WHEN isfinite(reading) THEN reading END AS usable
    FROM (SELECT obs_id, unit_id, ts, unnest(range(1, {len(MEASURES) + 1}))::INT AS col_no,
                 unnest({MEASURES}) AS feature, unnest([{", ".join(MEASURES)}]) AS reading
          FROM (SELECT DISTINCT * FROM observations))"""

LATEST_CELLS = """
    SELECT *, CASE WHEN isfinite(reading) THEN reading END AS usable
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY row_id, col_no
                               ORDER BY received_at DESC, reading DESC NULLS LAST, unit_id DESC NULLS LAST) = 1"""

WITH_HIT_COUNTS = """
    WITH log AS (
        SELECT DISTINCT run_id, round_no, trial_no, col_no, is_shadow, importance
        FROM trial_scores WHERE isfinite(importance)
    ), marked AS (
        SELECT *, coalesce(NOT is_shadow AND importance > max_shadow, false) AS hit
        FROM (SELECT *, max(importance) FILTER (is_shadow) OVER (PARTITION BY run_id, round_no, trial_no) AS max_shadow
              FROM log)
    ), rounds AS (
        SELECT run_id, round_no, count(DISTINCT trial_no) AS n_trials FROM log GROUP BY ALL
    ), counts AS (
        SELECT run_id, round_no, col_no, count(*) FILTER (hit) AS hits, n_trials
        FROM marked JOIN rounds USING (run_id, round_no) WHERE NOT is_shadow GROUP BY ALL
    )"""

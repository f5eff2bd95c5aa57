"""DuckDB reference SQL for the results of the queries in `streams` once all input is processed."""

from shadowsift.queries.common_sql import (
    LATEST_CELLS,
    OBSERVATION_CELLS,
    WITH_HIT_COUNTS,
    p_value,
    parse_lines_sql,
    stddev_pop_sql,
)
from shadowsift.sources.plant_tables import CELL_COLUMNS

LINE_COUNTS = f"""
    SELECT file_name, count(*) FILTER (loaded) AS n_loaded, count(*) FILTER (NOT loaded) AS n_rejected,
           count(*) FILTER (loaded IS NULL) AS n_blank, avg(label) FILTER (loaded) AS label_mean
    FROM timed_lines
    LEFT JOIN (SELECT file_name, line_no, len(fields) = 10 AND list_count(faults) = 0 AS loaded,
                      try_cast(fields[-1] AS DOUBLE) AS label
               FROM ({parse_lines_sql("timed_lines")})) USING (file_name, line_no)
    GROUP BY file_name"""

COMPLETE_ROWS = f"""
    SELECT row_id,
           {", ".join(f"max(reading) FILTER (col_no = {i}) AS {name}" for i, name in enumerate(CELL_COLUMNS, 1))},
           max(received_at) AS updated_at
    FROM ({LATEST_CELLS}) WHERE col_no BETWEEN 1 AND 9 GROUP BY row_id HAVING count(usable) = 9"""

DAILY_MOMENTS = f"""
    SELECT ts::DATE AS obs_date, feature, count(*) AS n, avg(usable) AS mean, {stddev_pop_sql("usable")} AS stddev
    FROM ({OBSERVATION_CELLS}) WHERE ts IS NOT NULL AND usable IS NOT NULL GROUP BY obs_date, feature"""

ALERTS = f"""
    WITH readings AS (
        SELECT * FROM ({OBSERVATION_CELLS}) WHERE usable IS NOT NULL AND feature <> 'label'
    ), baselines AS (
        SELECT unit_id, feature, avg(usable) AS mean, stddev_pop(usable) AS stddev
        FROM readings WHERE ts < TIMESTAMP '2025-02-01' GROUP BY ALL HAVING min(usable) < max(usable)
    ), scored AS (
        SELECT obs_id, feature, unit_id, reading, (reading - mean) / stddev AS z
        FROM readings JOIN baselines USING (unit_id, feature) WHERE ts >= TIMESTAMP '2025-02-01'
    )
    SELECT * FROM (SELECT *, {p_value("z")} AS p_value FROM scored) WHERE p_value < 0.01"""

DUE_VOTE_DECISIONS = f"""{WITH_HIT_COUNTS}
    SELECT run_id, round_no, col_no, hits,
           if(hits > 0.8 * (counts.n_trials - 1), 'important', 'unimportant') AS decision
    FROM counts JOIN selection_runs USING (run_id)
    WHERE rule_name = 'vote' AND counts.n_trials >= selection_runs.n_trials"""

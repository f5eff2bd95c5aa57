"""DuckDB reference SQL for the queries in `statistics`."""

from shadowsift.queries.common_sql import (
    LATEST_CELLS,
    OBSERVATION_CELLS,
    p_value,
    stddev_pop_sql,
    zscore_sql,
)
from shadowsift.sources.plant_tables import MEASURES

_MOMENT_AGGREGATES = f"""
    count(usable) AS n, avg(usable) AS mean, pow({stddev_pop_sql("usable")}, 2) AS variance, {stddev_pop_sql("usable")} AS stddev"""

MOMENTS = f"""
    SELECT feature, {_MOMENT_AGGREGATES}
    FROM (SELECT unnest({MEASURES}) AS feature) LEFT JOIN ({OBSERVATION_CELLS}) USING (feature) GROUP BY feature"""

MOMENTS_BY_UNIT = f"SELECT unit_id, feature, {_MOMENT_AGGREGATES} FROM ({OBSERVATION_CELLS}) GROUP BY unit_id, feature"

STANDARDISED_PREDICTORS = f"""
    SELECT obs_id, {", ".join(f"max(z) FILTER (col_no = {i}) AS z{i}" for i in range(1, 13))}
    FROM (SELECT *, {zscore_sql("usable", "OVER (PARTITION BY col_no)")} AS z FROM ({OBSERVATION_CELLS}))
    GROUP BY obs_id"""

CELL_ZSCORES_BY_UNIT = f"""
    SELECT row_id, col_no, unit_id, reading, {zscore_sql("usable", "OVER (PARTITION BY unit_id, col_no)")} AS z
    FROM ({LATEST_CELLS})"""

EXTREME_ZSCORES_BY_UNIT = f"""
    WITH scored AS (
        SELECT *, {zscore_sql("usable", "OVER (PARTITION BY unit_id, col_no)")} AS score
        FROM ({OBSERVATION_CELLS}) WHERE usable IS NOT NULL AND feature <> 'label'
    ), ends AS (
        SELECT unit_id, feature, count(*) AS n, min(score) AS low, max(score) AS high,
               arg_min(usable, score) AS lowest, arg_max(usable, score) AS highest
        FROM scored GROUP BY ALL
    )
    SELECT unit_id, feature, n, if(abs(high) - abs(low) < 1e-6, lowest, highest) AS reading,
           if(abs(high) - abs(low) < 1e-6, low, high) AS z
    FROM ends"""

FLAGGED_CELLS = f"""
    WITH scored AS (
        SELECT row_id, col_no, {zscore_sql("usable", "OVER (PARTITION BY col_no)")} AS z
        FROM ({LATEST_CELLS}) WHERE usable IS NOT NULL
    )
    SELECT *, coalesce(p_value < 0.01, false) AS flagged FROM (SELECT *, {p_value("z")} AS p_value FROM scored)"""

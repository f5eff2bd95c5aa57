"""DuckDB reference SQL for the queries in `matrices`."""

from shadowsift.queries.common_sql import (
    LATEST_CELLS,
    HEADER_FIELDS,
    OBSERVATION_CELLS,
    parse_lines_sql,
    trim_sql,
)
from shadowsift.sources.plant_tables import CELL_COLUMNS, MEASURES, PREDICTORS

QUARANTINED_LINES = f"""
    WITH lines AS (
        SELECT 'train' AS dataset, 9 AS width, * FROM ({parse_lines_sql("train_lines")})
        UNION ALL
        SELECT 'timed', 10, * FROM ({parse_lines_sql("timed_lines")})
    ), placed AS (
        SELECT *, CASE WHEN len(fields) = width THEN list_position([f IS NOT NULL FOR f IN faults], true) END AS place
        FROM lines
    )
    SELECT dataset, file_name, line_no, len(fields)::INT AS n_fields,
           coalesce(faults[place], 'width') AS reason, place::INT AS field_no
    FROM placed WHERE len(fields) <> width OR place IS NOT NULL"""

OBSERVATION_PROFILE = f"""
    WITH readings AS (
        SELECT *, count(*) FILTER (usable IS NULL) OVER (PARTITION BY obs_id) AS n_faults FROM ({OBSERVATION_CELLS})
    )
    SELECT feature,
           count(obs_id) FILTER (reading IS NULL) AS n_null,
           count(*) FILTER (isnan(reading)) AS n_nan,
           count(*) FILTER (isinf(reading)) AS n_infinite,
           count(*) FILTER (usable IS NULL AND n_faults = 1) AS n_only_fault,
           count(DISTINCT usable) <= 1 AS is_constant,
           count(obs_id) AS n_rows,
           (SELECT count(*) FROM observations) - count(obs_id) AS n_repeats,
           count(*) FILTER (n_faults = 0) AS n_usable
    FROM (SELECT unnest({MEASURES}) AS feature) LEFT JOIN readings USING (feature)
    GROUP BY feature"""

EXPORTED_MATRIX = """
    SELECT DISTINCT obs_id, x1, x3, x7, label FROM observations
    WHERE isfinite(x1) AND isfinite(x3) AND isfinite(x7) AND isfinite(label)"""

LINE_NUMBERS = f"""
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id
    FROM train_lines WHERE {trim_sql("line")} <> ''"""

UNPIVOTED_OBSERVATIONS = (
    f"SELECT obs_id, col_no, feature, reading FROM ({OBSERVATION_CELLS})"
)

PIVOTED_CELLS = f"""
    SELECT row_id,
           {", ".join(f"max(reading) FILTER (col_no = {i}) AS {name}" for i, name in enumerate(CELL_COLUMNS, 1))},
           count(*)::INT AS n_cells
    FROM ({LATEST_CELLS}) WHERE col_no BETWEEN 1 AND 9 GROUP BY row_id"""

TRANSPOSED_SPECTRA = """
    WITH numbered AS (
        SELECT vals, row_number() OVER (ORDER BY sample_id) - 1 AS row_no FROM spectra WHERE len(vals) = 121
    )
    SELECT col_no, row_no // 1024 AS chunk_no, list(reading ORDER BY row_no) AS vals
    FROM (SELECT row_no, generate_subscripts(vals, 1)::INT AS col_no, unnest(vals) AS reading FROM numbered)
    GROUP BY ALL"""

SPECTRA_CATALOG = f"""
    WITH named AS (
        SELECT generate_subscripts(names, 1) AS col_no, unnest(names) AS feature, len(names) AS width
        FROM ({HEADER_FIELDS}) WHERE dataset = 'spectra'
    ), found AS (
        SELECT col_no, count(*) AS n_rows, count(*) FILTER (isfinite(reading)) AS n_finite
        FROM (SELECT generate_subscripts(vals, 1) AS col_no, unnest(vals) AS reading FROM spectra) GROUP BY col_no
    )
    SELECT col_no::INT AS col_no, feature,
           CASE WHEN col_no = width THEN 'label' WHEN col_no < width THEN 'predictor' ELSE 'extra' END AS role,
           coalesce(n_rows, 0) AS n_rows, coalesce(n_finite, 0) AS n_finite
    FROM named FULL JOIN found USING (col_no)"""

FEATURE_ARRAYS = f"""
    SELECT DISTINCT obs_id, [{", ".join(PREDICTORS)}] AS features, label FROM observations
    WHERE {" AND ".join(f"isfinite({name})" for name in MEASURES)}"""

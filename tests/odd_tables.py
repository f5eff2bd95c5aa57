"""Small synthetic plant tables for testing, consisting mostly of edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from shadowsift.sources.local import create_local_df
from shadowsift.sources.plant_tables import SCHEMAS
from tests.support import INF, NAN

_START_TIME = datetime(2025, 1, 20)
_NON_FINITE_VALUES = [None, NAN, INF, -INF]

# Synthetic field values that are deliberately malformed or unusual.
_EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "\t",
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "inf",
        "1e999",
        "-1e999",
        "1e-999",
    ],
    *[
        "+1.5",
        ".5",
        "5.",
        "1.5E+00",
        " 7 ",
        "\t8",
        ".",
        "e5",
        "1e",
        "1d",
        "1f",
        "0x1p3",
        "1 2",
        '"3"',
        "--1",
    ],
    *["−1", "١", "1 ", "2\r", "3\x0b", "1_000", "null"],
]


def write_tables(
    spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write each plant table as a Parquet directory. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "header_files": [
            (
                "train",
                False,
                "old,names\r\n a ,A,,a.b,`c`,row_id,a,温度 ,label\r\n \t\r\n",
            ),
            ("timed", True, "t,file_path,vals,c,c,,f,g,h,y\n"),
            ("spectra", False, ",".join(f"w{i}" for i in range(121))),
            ("cells", True, "t, first ,,third\r"),
            ("Cells", False, "only"),
            ("clock", True, "t"),
            ("blank", False, " \n\t\n"),
            ("empty", True, ""),
        ],
        "train_lines": _make_lines(rng, 9),
        "timed_lines": _make_lines(rng, 10),
        "observations": _add_duplicates(rng, _make_observations(rng)),
        "cells": _add_duplicates(rng, _make_cells(rng)),
        "spectra": _make_spectra(rng),
        "selection_runs": _make_runs(rng),
        "trial_scores": _add_duplicates(rng, _make_trial_scores(rng)),
        "holdout_scores": _add_duplicates(rng, _make_holdout_scores(rng)),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add random duplicates, skew the data so that one row makes up a third of the table, and shuffle."""
    rows_with_duplicates = (
        rows
        + rng.choices(rows, k=len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) * 3 // 5)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _maybe_non_finite(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice(_NON_FINITE_VALUES) if rng.random() < probability else value


def _random_timestamp(rng: random.Random, steps: int = 8) -> datetime:
    return _START_TIME + timedelta(days=8 * rng.randrange(steps))


def _make_lines(rng: random.Random, n_fields: int) -> list[tuple]:
    def make_numeric_fields(n: int) -> list[str]:
        return [str(round(rng.uniform(-5, 5), 2)) for _ in range(n)]

    texts = [
        "",
        " \t",
        ",",
        "," * (n_fields - 1),
        ",".join(make_numeric_fields(n_fields)) + ",",
        ";".join(make_numeric_fields(n_fields)),
    ]
    texts += [
        ",".join(make_numeric_fields(n))
        for n in [1, n_fields - 1, n_fields + 1, *[n_fields] * 20]
    ] * 2
    for field in _EDGE_CASE_FIELDS:
        for position in (0, rng.randrange(n_fields), n_fields - 1):
            texts.append(
                ",".join(
                    [
                        *make_numeric_fields(position),
                        field,
                        *make_numeric_fields(n_fields - position - 1),
                    ]
                )
            )
    texts += [",".join(rng.choices(_EDGE_CASE_FIELDS, k=n_fields)) for _ in range(10)]
    file_paths = ["b.dat", "B.dat", "a/ b=%.dat", "～.dat", "\U0001f4c8.dat", ""]
    lines = [
        (rng.choice(file_paths), 3 * line_no + 1, text)
        for line_no, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines)) + [("blank.dat", 1, " ")]


def _make_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for obs_id in [*range(-5, 150), 2**62 + 1, 2**62 + 2]:
        values = [rng.gauss(0, 1) for _ in range(13)]
        values[3], values[4], values[10] = (
            1e5 + values[3],
            42.7,
            rng.choice([0.0, -0.0]),
        )
        unit_id = obs_id if obs_id < 0 else rng.choice([1, 1, 1, 1, 1, 2, None])
        ts = rng.choice([None, *[_random_timestamp(rng)] * 9])
        rows.append(
            (
                obs_id,
                unit_id,
                ts,
                _random_timestamp(rng),
                *(_maybe_non_finite(rng, value, 0.03) for value in values),
            )
        )
    return [*rows, (999, 9, _START_TIME, _START_TIME, *[None] * 13)]


def _make_cells(rng: random.Random) -> list[tuple]:
    return [
        (
            row_id,
            rng.choice([1, 1, 2, 3, 4, None]),
            col_no,
            _maybe_non_finite(rng, reading, 0.07),
            _random_timestamp(rng, 2),
        )
        for row_id in range(40)
        for col_no in [-1, *range(11)]
        for _ in range(rng.choice([0, *[1] * 12, *[2] * 4, 4]))
        for reading in [0.1 if col_no == 5 else round(rng.expovariate(1), 1)]
    ] + [(99, 1, 10, 1.0, _START_TIME)]


def _make_spectra(rng: random.Random) -> list[tuple]:
    lengths = [0, 1, 120, 122, 130, *[121] * 25]
    arrays = [
        None,
        *(
            [_maybe_non_finite(rng, rng.random(), 0.003) for _ in range(length)]
            for length in lengths
        ),
    ]
    return list(zip(rng.sample(range(-50, 50), len(arrays) + 1), [*arrays, arrays[-1]]))


def _make_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            rng.choice([1, 2, 3, 5, None]),
            rng.choice(["cells", "cells", "Cells", "train", "blank", "unknown"]),
            rng.choice(["vote", "vote", "zscore", "Vote"]),
            rng.choice([0, 1, 2, 6, 10, 13]),
            _random_timestamp(rng, 3),
        )
        for run_id in range(3, 50)
    ]


def _make_trial_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(45):
        signal_by_col = {
            col_no: rng.choice([0.0, 0.15, 0.25, 0.5])
            for col_no in rng.sample([0, 1, 2, 3, 4, 9, 100], 4)
        }
        missing_rate = rng.choice([0, 0, 0.03, 0.3])
        for round_no in rng.choice([[1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [2], [1, 3]]):
            shadow_flags = rng.choice([[False], [True], *[[False, True]] * 10])
            has_identical_trials = rng.random() < 0.15
            for trial_no in rng.choice(
                [[1], [2, 3], [0, 1, 2, 4], range(1, 7), range(1, 11), range(1, 14)]
            ):
                score_rng = random.Random(
                    run_id if has_identical_trials else rng.random()
                )
                for col_no in signal_by_col:
                    for is_shadow in shadow_flags:
                        importance = round(
                            score_rng.uniform(-0.04, 0.3)
                            + signal_by_col[col_no] * (not is_shadow),
                            1,
                        )
                        if rng.random() >= missing_rate:
                            key = (run_id, round_no, trial_no, col_no, is_shadow)
                            rows.append(
                                (
                                    *key,
                                    _maybe_non_finite(rng, importance, missing_rate),
                                    _random_timestamp(rng),
                                )
                            )
    return [
        *rows,
        (46, 1, 1, 1, False, NAN, _START_TIME),
        (46, 1, 2, 1, False, None, _START_TIME),
    ]


def _make_holdout_scores(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            round_no,
            trial_no,
            row_no,
            _maybe_non_finite(rng, 5.0, 0.1),
            _maybe_non_finite(rng, 5 + max_error * rng.random(), missing_rate),
        )
        for run_id in range(8)
        for round_no in range(1, 4)
        for max_error, missing_rate in [
            (rng.choice([0, 1, 2]), rng.choice([0.1, 0.1, 1]))
        ]
        for trial_no in range(1, 4)
        for row_no in range(4)
    ]

import pytest

from shadowsift import resume_selection, select_from_files
from shadowsift.cli import EXIT_UNFINISHED, main
from tests.builders import SHORT_VOTE_SETTINGS, make_synthetic_columns
from tests.support import assert_rows_equal

HEADER = "old,names\nepoch, feed.temp ,,flat,feed.temp,row_id\n"
LINES = [",".join(map(str, row)) for row in zip(*make_synthetic_columns().values())]


def write_files(base_dir, parts, header=HEADER):
    (base_dir / "data").mkdir(parents=True)
    for part_no, lines in enumerate(parts):
        (base_dir / "data" / f"{part_no}.dat").write_text("\n".join(lines))
    (base_dir / "header").write_text(header)
    return str(base_dir / "data"), str(base_dir / "header")


def test_cli_pauses_resumes_and_prints_selected_names(spark, tmp_path, output, capsys):
    # The last two lines are deliberately malformed.
    data_path, header_path = write_files(
        tmp_path, [LINES[:100], [*LINES[100:], "noon,1,2,3,4,5", "1,2"]]
    )
    options = [
        "--timestamped",
        "--rule",
        "proportion",
        "--trees",
        "8",
        "--depth",
        "4",
        "--max-trials",
        "1",
    ]
    assert (
        main(
            [
                "select",
                "--data",
                data_path,
                "--header",
                header_path,
                "--output",
                output,
                *options,
            ]
        )
        == EXIT_UNFINISHED
    )
    assert main(["resume", "--output", output]) == 0
    assert capsys.readouterr().out == "feed.temp\nfeed.temp\n"

    run = resume_selection(spark, output)
    assert_rows_equal(run.selected, [(1, "feed.temp"), (4, "feed.temp")])
    assert_rows_equal(
        run.quarantine.select("line", "reason"),
        [("noon,1,2,3,4,5", "not_numeric"), ("1,2", "width")],
    )


def test_row_keys_preserve_duplicates_and_are_independent_of_file_layout(
    spark, tmp_path
):
    lines = LINES[:20] + LINES[:1] * 10
    single_file_df, multi_file_df = (
        select_from_files(
            spark,
            *write_files(tmp_path / name, parts),
            SHORT_VOTE_SETTINGS,
            max_trials=0,
        ).matrix
        for name, parts in [("one", [lines]), ("other", [lines[:4:-1], lines[:5]])]
    )
    assert single_file_df.count() == 30
    assert_rows_equal(single_file_df, multi_file_df)


def test_cli_rejects_header_without_predictors(spark, tmp_path, output, capsys):
    data_path, header_path = write_files(tmp_path, [["1,2"]], header="epoch,label")
    with pytest.raises(SystemExit):
        main(
            [
                "select",
                "--data",
                data_path,
                "--header",
                header_path,
                "--output",
                output,
                "--timestamped",
            ]
        )
    assert "at least one predictor" in capsys.readouterr().err

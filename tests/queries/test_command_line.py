import pytest

from shadowsift import current_result
from shadowsift.cli import main
from shadowsift.queries import matrices_sql
from tests.support import assert_matches_sql


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "predict_holdout Train on 70% of the usable observations" in help_text
    assert "read_table" not in help_text


def test_query_publishes_result_and_detail_tables(spark, odd_folder, output):
    assert (
        main(
            [
                "query",
                "validate_observations",
                "--tables",
                odd_folder,
                "--output",
                output,
            ]
        )
        == 0
    )
    result = current_result(spark, output).read("result")
    assert_matches_sql(result, matrices_sql.OBSERVATION_PROFILE, odd_folder)
    assert (
        current_result(spark, f"{output}/details").read("usable").count()
        == result.first().n_usable
    )

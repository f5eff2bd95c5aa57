from pyspark.sql import functions as F

from shadowsift import Forest, current_result, predict
from shadowsift.operators.sampling import is_training_row
from shadowsift.plans.scoring import predict_holdout, score_unlabelled_rows
from tests.builders import TINY_FOREST, make_synthetic_df
from tests.support import NAN, assert_rows_equal

PREDICTORS = ["strong", "noise", "weak"]


def test_holdout_labels_do_not_leak_into_predictions(spark, output):
    df = make_synthetic_df(spark)
    corrupted_df = df.withColumn(
        "label", F.when(is_training_row("id"), F.col("label")).otherwise(-1e6)
    )
    baseline_result = predict_holdout(
        df, "id", "label", PREDICTORS, size=TINY_FOREST, output=output
    )
    corrupted_result = predict_holdout(
        corrupted_df, "id", "label", PREDICTORS, size=TINY_FOREST
    )
    assert sorted(baseline_result.drop("label").collect()) == sorted(
        corrupted_result.drop("label").collect()
    )
    assert_rows_equal(
        baseline_result.select("side", F.isnull("prediction")).distinct(),
        [("train", True), ("test", False)],
    )
    assert current_result(spark, output).read("error").first().rmse < 2.5


def test_unlabelled_rows_are_deduplicated_and_scored_by_saved_forest(spark, output):
    row_id = F.col("id")
    df = make_synthetic_df(spark).withColumns(
        {
            "label": F.when(row_id == 0, NAN).when(row_id > 2, F.col("label")),
            "weak": F.when(row_id != 2, F.col("weak")),
        }
    )
    scored = score_unlabelled_rows(
        df.union(df), "id", "label", PREDICTORS, size=TINY_FOREST, output=output
    )
    forest = Forest.load(current_result(spark, output) / "forest")
    assert_rows_equal(
        scored, predict(forest, df.where(row_id <= 2)).select("id", "prediction")
    )
    assert_rows_equal(scored.where("prediction IS NULL"), [(2, None)])

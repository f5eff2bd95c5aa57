import numpy as np
import pytest
from pyspark.sql import functions as F

from shadowsift import FULL_FOREST, Forest, ForestSize, fit_forest, predict
from shadowsift.models.forest import feature_importances, forest_nodes
from shadowsift.session import session_settings
from shadowsift.sources.folders import Folder
from tests.builders import TINY_FOREST, make_synthetic_df
from tests.support import INF, NAN, assert_rows_equal


@pytest.fixture(scope="module")
def forest(spark):
    return fit_forest(make_synthetic_df(spark), "id", size=TINY_FOREST)


@pytest.fixture(scope="module")
def saved(spark, forest, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("forest")))
    forest.save(folder)
    return folder


def test_default_forest_hyperparameters():
    assert FULL_FOREST == ForestSize(num_trees=500, max_depth=30, max_bins=32)


def test_informative_features_rank_above_noise(spark, forest):
    ranked = sorted(
        feature_importances(spark, forest).collect(), key=lambda row: row.rank_no
    )
    assert [row.feature for row in ranked] == ["strong", "weak", "noise", "flat"]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[-1].importance == 0


def test_holdout_rmse_beats_mean_baseline(spark, forest):
    scored_pdf = predict(forest, make_synthetic_df(spark, seed=1)).toPandas()
    assert (
        np.sqrt(np.mean((scored_pdf.label - scored_pdf.prediction) ** 2))
        < 0.6 * scored_pdf.label.std()
    )


def test_fit_ignores_row_order_duplicates_and_invalid_rows(spark, forest):
    df = make_synthetic_df(spark)
    invalid_df = df.withColumns({"id": F.col("id") + 1000, "weak": F.lit(NAN)})
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        refit_forest = fit_forest(
            df.union(df).union(invalid_df).orderBy("noise"), "id", size=TINY_FOREST
        )
    assert refit_forest.model.featureImportances == forest.model.featureImportances


def test_constant_label_yields_no_splits_and_exact_predictions(spark):
    df = make_synthetic_df(spark).withColumn("label", F.lit(1e9 + 0.1))
    forest = fit_forest(df, "id", size=TINY_FOREST)
    expected = [
        (name, 0.0, rank_no) for rank_no, name in enumerate(forest.predictors, start=1)
    ]
    assert_rows_equal(feature_importances(spark, forest), expected)
    assert predict(forest, df).where("prediction = label").count() == df.count()


@pytest.mark.parametrize(("scale", "shift"), [(1e-12, 0), (1, 1e10), (1e160, 0)])
def test_importances_are_invariant_to_label_scale_and_shift(
    spark, forest, scale, shift
):
    df = make_synthetic_df(spark).withColumn("label", F.col("label") * scale + shift)
    importances = fit_forest(
        df, "id", size=TINY_FOREST
    ).model.featureImportances.toArray()
    assert importances == pytest.approx(
        forest.model.featureImportances.toArray(), abs=0.005
    )


@pytest.mark.parametrize("fault", [None, NAN, INF])
def test_null_or_non_finite_predictor_yields_null_prediction(spark, forest, fault):
    df = make_synthetic_df(spark, 3).withColumn(
        "weak", F.when(F.col("id") > 0, F.col("weak")).otherwise(fault)
    )
    assert_rows_equal(
        predict(forest, df).select("id", F.isnull("prediction")),
        [(0, True), (1, False), (2, False)],
    )


def test_fit_returns_none_without_valid_rows(spark):
    df = make_synthetic_df(spark, 3).withColumn("label", F.lit(NAN))
    assert fit_forest(df, "id", size=TINY_FOREST) is None
    assert predict(None, df).where("prediction IS NULL").count() == 3


def test_rejects_distinct_rows_with_duplicate_key(spark):
    with pytest.raises(ValueError, match="must identify"):
        fit_forest(
            make_synthetic_df(spark).withColumn("id", F.col("id") % 399),
            "id",
            size=TINY_FOREST,
        )


def test_save_load_round_trip_preserves_predictions(spark, forest, saved):
    df = make_synthetic_df(spark, 50, seed=1)
    assert_rows_equal(predict(Forest.load(saved), df), predict(forest, df))


def test_traversing_exported_nodes_reproduces_predictions(spark, forest, saved):
    nodes = {
        (node.tree_no, node.node_no): node for node in forest_nodes(saved).collect()
    }

    def find_leaf(row, tree_no, node_no=1):
        node = nodes[tree_no, node_no]
        return (
            find_leaf(row, tree_no, 2 * node_no + (row[node.feature] > node.threshold))
            if node.feature
            else node
        )

    for row in predict(forest, make_synthetic_df(spark, 50, seed=1)).collect():
        tree_predictions = [
            find_leaf(row, tree_no).prediction
            for tree_no in range(1, TINY_FOREST.num_trees + 1)
        ]
        assert np.mean(tree_predictions) == pytest.approx(row.prediction)

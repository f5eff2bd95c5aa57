from pyspark.ml import Pipeline, PipelineModel

from shadowsift import ShadowSelector, ShadowSelectorModel
from tests.builders import make_synthetic_df


def test_fitted_pipeline_transforms_after_save_and_load(spark, output):
    df = make_synthetic_df(spark)
    model = Pipeline(stages=[ShadowSelector(keyCol="id", numTrees=8, maxDepth=4)]).fit(
        df
    )
    assert model.stages[0].selection.finished
    model.save(output)
    loaded_model = PipelineModel.load(output)
    assert loaded_model.transform(df).columns == ["id", "strong", "weak", "label"]
    assert loaded_model.transform(df.drop("label", "noise")).columns == [
        "id",
        "strong",
        "weak",
    ]


def test_empty_selection_keeps_key_and_label(spark, output):
    ShadowSelectorModel(keyCol="id", selectedCols=[]).save(output)
    assert ShadowSelectorModel.load(output).transform(
        make_synthetic_df(spark)
    ).columns == ["id", "label"]

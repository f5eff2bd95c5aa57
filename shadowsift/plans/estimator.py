"""Feature selection as a Spark ML pipeline stage."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from shadowsift.defaults import MAX_DEPTH, NUM_TREES, SEED
from shadowsift.models.forest import ForestSize
from shadowsift.models.matrix import training_rows
from shadowsift.operators.reshape import select_feature_columns
from shadowsift.plans.selection import Selection, run_selection
from shadowsift.plans.settings import Settings


class _TableParams(HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "column that identifies a row",
        TypeConverters.toString,
    )


class ShadowSelector(Estimator, _TableParams, HasInputCols, HasSeed):
    """Selects the relevant features from `inputCols`, which defaults to all columns except the key and label."""

    rule = Param(
        Params._dummy(),
        "rule",
        "'vote', 'proportion' or 'extreme'",
        TypeConverters.toString,
    )
    numTrees = Param(
        Params._dummy(),
        "numTrees",
        "trees in the forest of a trial",
        TypeConverters.toInt,
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt
    )
    outputPath = Param(
        Params._dummy(),
        "outputPath",
        "folder for the tables of the run",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        keyCol: str | None = None,
        labelCol: str = "label",
        inputCols: list[str] | None = None,
        rule: str = "vote",
        numTrees: int = NUM_TREES,
        maxDepth: int = MAX_DEPTH,
        seed: int = SEED,
        outputPath: str | None = None,
    ) -> None:
        super().__init__()
        self._setDefault(
            rule="vote",
            numTrees=NUM_TREES,
            maxDepth=MAX_DEPTH,
            seed=SEED,
            inputCols=[],
            outputPath="",
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ShadowSelectorModel:
        get_param = self.getOrDefault
        size = ForestSize(get_param("numTrees"), get_param("maxDepth"))
        selection = run_selection(
            training_rows(
                dataset,
                get_param("keyCol"),
                get_param("labelCol"),
                get_param("inputCols") or None,
            ),
            Settings.for_rule(get_param("rule"), seed=get_param("seed"), size=size),
            output=get_param("outputPath"),
        )
        model = ShadowSelectorModel(
            keyCol=get_param("keyCol"),
            labelCol=get_param("labelCol"),
            selectedCols=selection.selected_names(),
        )
        model.selection = selection
        return model


class ShadowSelectorModel(Model, _TableParams):
    """Projects a table to its key, the selected predictors and, if present, its label.

    Attributes:
        selection: The selection run that produced this model, or None if the model was loaded from storage.
    """

    selectedCols = Param(
        Params._dummy(),
        "selectedCols",
        "the selected predictors",
        TypeConverters.toListString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        keyCol: str | None = None,
        labelCol: str = "label",
        selectedCols: list[str] | None = None,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)
        self.selection: Selection | None = None

    def getSelectedCols(self) -> list[str]:
        """Return the selected predictors in column order."""
        return self.getOrDefault(self.selectedCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label_cols = (
            [self.getLabelCol()] if self.getLabelCol() in dataset.columns else []
        )
        return select_feature_columns(
            dataset,
            self.getSelectedCols(),
            [self.getOrDefault(self.keyCol), *label_cols],
        )

"""All-relevant feature selection on Spark: select the features that outperform their shadow features."""

import sys

from pyspark import cloudpickle

from shadowsift.models.forest import (
    FULL_FOREST,
    QUICK_FOREST,
    Forest,
    ForestSize,
    fit_forest,
    predict,
)
from shadowsift.models.matrix import training_rows, training_rows_from_arrays
from shadowsift.plans.estimator import ShadowSelector, ShadowSelectorModel
from shadowsift.plans.from_files import select_from_files
from shadowsift.plans.selection import (
    Selection,
    resume_selection,
    run_selection,
    select_by_vote,
    select_by_zscore,
    select_from_arrays,
)
from shadowsift.plans.settings import Settings
from shadowsift.plans.trials import run_trials
from shadowsift.sources.journal import current_result

# Pickle helpers by value into task closures, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "FULL_FOREST",
    "QUICK_FOREST",
    "Forest",
    "ForestSize",
    "Selection",
    "Settings",
    "ShadowSelector",
    "ShadowSelectorModel",
    "current_result",
    "predict",
    "resume_selection",
    "run_selection",
    "select_from_arrays",
    "select_from_files",
    "training_rows",
    "training_rows_from_arrays",
]

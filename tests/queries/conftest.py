import numpy as np
import pandas as pd
import pytest

from shadowsift.sources.plant_tables import MEASURES
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def plant_folder():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def observations(plant_folder):
    return (
        pd.read_parquet(f"{plant_folder}/observations.parquet")
        .drop_duplicates("obs_id")
        .set_index("obs_id")
    )


@pytest.fixture(scope="session")
def usable(observations):
    return observations[np.isfinite(observations[MEASURES]).all(axis=1)]

import os

import pytest

from quiltline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("quiltline-tests", master="local[4]", shuffle_partitions=4,
                            driver_memory="4g")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")

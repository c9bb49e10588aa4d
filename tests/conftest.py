import os

import pytest

from tests import odd_market
from tests.sessions import create_local_session, create_shuffle_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    return create_shuffle_session(spark)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return odd_market.write(
        tmp_path_factory.mktemp("odd"), odd_market.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})

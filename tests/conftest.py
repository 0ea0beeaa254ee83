"""One local Spark session shared by every test."""

import pytest

from helpers import make_spark


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()

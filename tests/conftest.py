"""Fixtures shared by all tests."""

import pytest

from tests.support.messy_market import write_messy_landing
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def messy_landing(spark, tmp_path_factory):
    return write_messy_landing(tmp_path_factory.mktemp("messy"), seed=1)

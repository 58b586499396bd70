from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.sessions import LARGE_INPUT_SETTINGS, create_local_session, settings
from tests.support.sites import Site, make_edge_case_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_site(data_root: Path) -> Site:
    return Site(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_site(data_root: Path) -> Site:
    return Site(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_site(data_root: Path) -> Site:
    return Site(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_site(small_site: Site, tmp_path_factory: pytest.TempPathFactory) -> Site:
    return make_edge_case_site(small_site, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield

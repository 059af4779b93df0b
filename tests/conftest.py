"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from ledgerfold.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, add_rows, build_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_ledger(spark, tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_ledger(spark, tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS})

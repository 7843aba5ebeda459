"""Shared fixtures for the warehouse tests."""

import pytest

from tripmart.sources.snapshots import Warehouse


@pytest.fixture
def warehouse(database) -> Warehouse:
    return Warehouse(database)

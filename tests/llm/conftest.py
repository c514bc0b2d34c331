"""Fixtures for the corpus tests."""

import pytest

from tillsight.operators import joins


@pytest.fixture
def nothing_is_small(many_partitions, monkeypatch):
    """Force salted shuffle joins, as if every table exceeded the broadcast threshold."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)

"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tripmart.llm import linking


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Spy on `compare_in_tiles` and record the number of candidate pairs in each search pass."""
    pair_counts = []
    original_compare = linking.compare_in_tiles

    def compare_spy(members_df, *args):
        pair_count = F.expr("count_if(is_probe) * (count(*) - 1) AS pairs")
        pair_counts.append(
            members_df.groupBy("group").agg(pair_count).agg(F.sum("pairs")).first()[0]
            or 0
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(linking, "compare_in_tiles", compare_spy)
    return pair_counts

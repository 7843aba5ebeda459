import pytest

from tests.support import get_physical_plan, rows
from tripmart.llm.ordering import with_next_document


@pytest.mark.parametrize("count", [1, 20_000])
def test_next_document_follows_id_order_and_wraps_around(spark, count):
    conflicting_cols = (f"'kept' AS {name}" for name in ("own", "guest", "range"))
    docs = spark.range(count).selectExpr("id * id - 999 AS doc_id", *conflicting_cols)
    paired_df = with_next_document(docs, "doc_id")
    ids = [i * i - 999 for i in range(count)]
    expected = [(a, *["kept"] * 3, (b,)) for a, b in zip(ids, ids[1:] + ids[:1])]
    assert rows(paired_df) == expected
    assert "SinglePartition" not in get_physical_plan(paired_df)

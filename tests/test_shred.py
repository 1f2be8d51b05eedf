"""Shredding hands its rows on in small batches, however many documents arrive at once."""

import pyarrow as pa
import pytest

from conftest import landing
from strata.operators import records, shred

DOCUMENT = f"<r>{'<a v="1"/>' * 100}{''.join(f'<b{i}/>' for i in range(100))}</r>"


@pytest.mark.parametrize("shredded, rows_each", [(shred.leaf_rows, 100), (shred.path_summaries, 103)])
def test_rows_are_handed_on_before_all_documents_are_read(spark, monkeypatch, shredded, rows_each):
    docs = landing(spark, [(1, DOCUMENT)]).selectExpr("'made up' AS source", "doc_id", "xml")
    tasks = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    shredded(docs)
    n = 300
    arrived = pa.RecordBatch.from_pydict({"source": ["made up"] * n, "doc_id": [*range(n)], "xml": [DOCUMENT] * n})
    sizes = [batch.num_rows for batch in tasks[0](iter([arrived]))]
    assert sum(sizes) == n * rows_each
    assert max(sizes) < records.ROWS + rows_each

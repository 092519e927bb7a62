"""A task works on a bounded part of a batch, however long its texts are."""

import numpy as np
import pyarrow as pa

from seekframe.operators import block_search
from seekframe.operators.block_search import BlockSearch
from seekframe.operators.bm25 import _SparseDotProductScorer
from seekframe.operators.postings import build_posting_blocks, unpack
from tests.support import values


def test_a_batch_of_long_texts_is_inverted_in_parts(spark):
    texts = spark.range(0, 30, 1, 1).selectExpr(
        "id AS row_id", "concat(repeat('a b ', 25000), 'last') AS body"
    )
    blocks = build_posting_blocks(texts, ["body"], "simple")
    tokens = values(blocks.where("term = ''"), "total_tf")
    assert sum(tokens) == 30 * 50_001 and max(tokens) < 600_000
    lasts = unpack(blocks.where("term = 'last'"), with_positions=True)
    assert values(lasts, "row_id", "doc_length", "positions") == [
        (row, 50_001, [50_000]) for row in range(30)
    ]


def test_a_batch_of_wide_rows_is_searched_in_parts(monkeypatch):
    sizes = []

    class Watched(_SparseDotProductScorer):
        def prepare(self, rows):
            sizes.append(rows.nbytes)
            return super().prepare(rows)

    monkeypatch.setattr(block_search, "BLOCK_BYTES", 50_000)
    features = [
        [{"name": name, "weight": 1.0 + row % 100} for name in range(100)]
        for row in range(300)
    ]
    rows = pa.record_batch({"row_id": np.arange(300), "_features": features})
    queries = pa.table({"_limit": [4], "_features": features[:1]})
    [hits] = BlockSearch(Watched(), [], None, ["_limit"], ["row_id"], ["row_id"]).run(
        queries, [rows]
    )
    assert hits["row_id"].to_pylist() == [99, 199, 299, 98]
    assert max(sizes) <= 50_000

"""Test that per-task memory and data movement stay bounded as tables grow."""

import numpy as np

from seekframe.jobs.approximate_search import ivfpq_index_refresh
from tests.awkward_tables import write_tables
from tests.support import physical_plan


def test_index_refresh_decodes_after_joins_without_broadcast(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(60, 128)).tolist()
    passages = [
        {"row_id": n, "id": str(n), "load_no": n // 40, "vector": vector}
        for n, vector in enumerate(vectors)
    ]
    entries_df = ivfpq_index_refresh(
        spark, write_tables(tmp_path, {"passages": passages})
    )
    plan = physical_plan(entries_df)
    assert "BroadcastExchange" not in plan
    assert plan.index("ArrowEvalPython") < plan.index("Join")
    assert sorted(
        (row.row_id, row.added, row.codes_before == row.codes)
        for row in entries_df.collect()
    ) == [(n, n >= 40, n < 40) for n in range(60)]

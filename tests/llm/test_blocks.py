"""Compare corpus-wide key counts with a reference count, using a hot key that appears in every block."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seekframe.llm import blocks
from seekframe.llm.blocks import COUNTLESS, BlockStore, decode_totals
from seekframe.llm.words import mix_hashes
from tests.llm.corpora import documents


@pytest.mark.parametrize("max_askers", [20, 1000])
def test_only_hot_keys_are_spread_across_shards(
    spark, small_blocks, monkeypatch, max_askers
):
    def count_block_keys(block):
        return np.unique(
            mix_hashes(block.rows["doc_id"].to_numpy().astype(np.uint64)),
            return_counts=True,
        )

    def summarize(is_hot_key, totals):
        return {"all": totals.sum(), "sharing_shards": is_hot_key.any()}

    def attach_totals(block, encoded_totals):
        return [
            pa.record_batch(
                {
                    "key": count_block_keys(block)[0].view(np.int64),
                    "total": decode_totals(encoded_totals),
                }
            )
        ]

    monkeypatch.setattr(blocks, "MAX_ASKERS", max_askers)
    ids = [i // 4 + 2 if i % 2 else 1 for i in range(1200)]
    corpus = BlockStore(documents(spark, ["x" * 200] * len(ids), ids))
    responses, stats = corpus.count_keys(count_block_keys, summarize)

    has_hot_key = corpus.count > max_askers
    expected = {**Counter(ids), 1: COUNTLESS} if has_hot_key else Counter(ids)
    keys = mix_hashes(np.array(list(expected), np.uint64)).view(np.int64).tolist()
    actual = corpus.map(attach_totals, "key long, total long", responses).collect()
    assert set(map(tuple, actual)) == set(zip(keys, expected.values(), strict=True))
    assert stats["all"] == len(ids) and has_hot_key == (max_askers == 20)
    assert (
        stats["sharing_shards"] > corpus.count / 3
        if has_hot_key
        else stats["sharing_shards"] == 0
    )

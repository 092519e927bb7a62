"""Test suffix array construction and search against pure Python references."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from seekframe.llm.ragged import Ragged
from seekframe.llm.suffix_array import SuffixArray, sort_suffixes

SYMBOLS = st.sampled_from([0, 1, 1, 2, 70_000])


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=30), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, repeats):
    text = symbols * repeats
    assert sort_suffixes(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=60),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=6), min_size=1, max_size=8),
)
def test_search_finds_all_occurrences_and_longest_prefix(text, patterns):
    def find_occurrences(pattern):
        return [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]

    index = SuffixArray(np.array(text, np.int64), depth=6)
    queries = Ragged.of_lengths(
        np.concatenate(patterns), [len(pattern) for pattern in patterns]
    )
    positions = index.positions(
        *index.find(queries.values, queries.starts, queries.lengths)
    )
    match_lengths = index.longest_matches(
        queries.values, queries.starts, queries.lengths
    )
    for i, pattern in enumerate(patterns):
        assert sorted(positions[i]) == find_occurrences(pattern)
        assert match_lengths[i] == sum(
            bool(find_occurrences(pattern[: size + 1])) for size in range(len(pattern))
        )

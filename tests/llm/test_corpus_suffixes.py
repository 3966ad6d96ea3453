"""Suffix arrays and common prefixes against plain sorting."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.suffixes import common_prefixes, suffix_array


@given(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 9))
def test_order_and_prefixes(values, limit):
    order = suffix_array(np.array(values, np.int64))
    assert order.tolist() == sorted(range(len(values)), key=lambda i: values[i:])

    def shared(a, b):
        n = 0
        while max(a, b) + n < len(values) and values[a + n] == values[b + n]:
            n += 1
        return min(n, limit)

    expected = [0 if i == 0 else shared(order[i - 1], order[i]) for i in range(len(values))]
    assert common_prefixes(np.array(values, np.int64), order, limit).tolist() == expected

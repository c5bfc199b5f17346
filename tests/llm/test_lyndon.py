import numpy as np
from hypothesis import given, settings, strategies as st

from vaxlake.llm.lyndon import suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(0, 1), max_size=60), st.lists(st.integers(-9, 99), max_size=60)))
def test_suffix_array_is_the_sorted_order_of_suffixes(symbols):
    assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_periodic_strings():
    for symbols in ([1] * 500, [1, 2] * 300, [2, 1] * 300, [1, 1, 2] * 200 + [1]):
        assert suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])

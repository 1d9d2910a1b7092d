"""Memory that the comparison of two blocks of stores takes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from caskworks.plans.similarity import Block, best_matches


def test_blocks_with_many_items_stay_small():
    # Made-up sales: few stores that buy very many items each.
    stores, each = 8, 100_000
    pick = np.random.default_rng(3)

    def rows(first):
        items = np.concatenate([np.arange(each) * 2 + i % 2 for i in range(stores)])
        lists = [pa.ListArray.from_arrays(np.arange(stores + 1, dtype=np.int32) * each, values) for values in (items, pick.random(stores * each) + 1)]
        return pa.table([pa.array(range(first, first + stores)), *lists], names=["store_number", "items", "sales"])

    left, right = rows(0), rows(100)
    tracemalloc.start()
    found = best_matches(Block(left), Block(right), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 3 * stores
    assert peak < 40 * 2 * stores * each

"""Linked sets of any size meet in a block of their prefixes."""

import numpy as np
import pytest

from rivulet.llm.shingle_join import MANY_BLOCKS, most_different, prefix


@pytest.mark.parametrize("threshold", [80, 90])
@pytest.mark.parametrize("size", [12, 60, 300, 5000])
def test_linked_sets_share_a_block(threshold, size):
    draw = np.random.default_rng(size)
    for _ in range(200):
        both = draw.integers(0, 2 ** 64, size, dtype=np.uint64)
        apart = int(draw.integers(0, most_different(size, size, threshold) // 2 + 1))
        other = np.concatenate([both[apart:], draw.integers(0, 2 ** 64, apart, dtype=np.uint64)])
        a, b = prefix(np.unique(both), threshold), prefix(np.unique(other), threshold)
        assert apart == 0 or np.intersect1d(a, b).size
        assert len(a) <= 2 * MANY_BLOCKS

import numpy as np
import pytest

from creditroll.llm.arrays import group_hashes, find_runs, search_hashes

BOUNDS = [4, 2**14, 2**64]


def random_hashes(count, bound):
    return np.random.default_rng(count).integers(bound, size=count, dtype=np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize("bound", BOUNDS)
def test_groups_equal_hashes_even_with_low_cardinality_keys(count, bound):
    hashes = np.tile(random_hashes(count, bound), 2)
    for keys in (hashes, hashes << 62):
        order, grouped = group_hashes(hashes, keys)
        assert sorted(order) == list(range(len(hashes)))
        assert grouped.tolist() == hashes[order].tolist()
        assert len(find_runs(grouped)[0]) == len(set(hashes.tolist()))


@pytest.mark.parametrize("count", [1, 2, 17, 50_000])
@pytest.mark.parametrize("bound", BOUNDS)
def test_interpolation_search_matches_binary_search(count, bound):
    table = np.sort(random_hashes(count, bound))
    extremes = np.array([0, 2**64 - 1], np.uint64)
    targets = np.concatenate(
        [table, table + 1, table - 1, random_hashes(999, 2**64), extremes]
    )
    assert (
        search_hashes(table, targets).tolist()
        == np.searchsorted(table, targets).tolist()
    )

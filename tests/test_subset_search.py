import pytest

from foldspar.operators.subset_search import search_subsets

FEATURES = list("abcdefghijklmnop")


def in_pairs(subsets: list[frozenset[str]]) -> list[float]:
    """Return each subset's error: a penalty per feature, minus one for each of three pairs it fully contains."""
    return [
        0.1 * len(subset) - sum(set(pair) <= subset for pair in ("ab", "cd", "ef"))
        for subset in subsets
    ]


@pytest.mark.parametrize("seed", range(5))
def test_finds_interacting_features_in_300_of_65535_subsets(seed):
    errors = search_subsets(FEATURES, in_pairs, seed=seed)
    assert len(errors) == 300 and min(errors, key=errors.get) == frozenset("abcdef")


def test_trials_are_batched_and_deterministic_per_seed():
    batch_sizes = []

    def run_search(seed: int) -> list[frozenset[str]]:
        return list(
            search_subsets(
                FEATURES,
                lambda batch: batch_sizes.append(len(batch)) or in_pairs(batch),
                70,
                30,
                seed,
            )
        )

    assert (
        run_search(1) == run_search(1) != run_search(2)
        and batch_sizes == [30, 30, 10] * 3
    )


@pytest.mark.parametrize("width", [0, 1, 8])
def test_small_feature_sets_are_searched_exhaustively(width):
    errors = search_subsets(FEATURES[:width], in_pairs)
    assert len(errors) == 2**width - 1 and frozenset() not in errors

"""Seeded feature subset search using Parzen estimators (Bergstra et al., 2011).

Stepwise selection misses features that are only useful in combination. This search evaluates whole subsets and biases
sampling towards features that appear more often in the best trials so far than in the rest. Trials are scored in
batches of size ``wave``, so the number of passes over the data scales with the number of batches rather than trials.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import compress, islice

import numpy as np

from foldspar.operators.splits import DEFAULT_SEED

# The top fraction of trials treated as good, and the number of candidates drawn from their distribution per proposal.
_GOOD_SHARE = 0.15
_DRAWS = 8

_Flags = tuple[bool, ...]


def _propose_subsets(
    errors: Mapping[_Flags, float], n_features: int, rng: np.random.Generator
) -> Iterator[_Flags]:
    """Yield non-empty, untried subsets as boolean masks, choosing the best candidate from each round of draws.

    Each round includes one uniform draw, so every subset remains reachable.
    """
    ranked_masks = np.reshape(sorted(errors, key=errors.get), (len(errors), n_features))
    trial_groups = np.split(ranked_masks, [math.ceil(_GOOD_SHARE * len(ranked_masks))])
    p_good, p_bad = (
        (group.sum(axis=0) + 1) / (len(group) + 2) for group in trial_groups
    )
    log_odds_ratio = np.log(p_good / (1 - p_good)) - np.log(p_bad / (1 - p_bad))
    inclusion_probs = np.vstack([*[p_good] * _DRAWS, np.full(n_features, 0.5)])
    seen = {*errors, (False,) * n_features}
    while True:
        candidates = map(
            tuple, (rng.random(inclusion_probs.shape) < inclusion_probs).tolist()
        )
        if best := max(
            (mask for mask in candidates if mask not in seen),
            key=log_odds_ratio.dot,
            default=None,
        ):
            seen.add(best)
            yield best


def search_subsets(
    features: Sequence[str],
    score_fn: Callable[[list[frozenset[str]]], Sequence[float]],
    n_trials: int = 300,
    wave: int = 30,
    seed: int = DEFAULT_SEED,
) -> dict[frozenset[str], float]:
    """Return the errors of ``n_trials`` distinct non-empty subsets (or all, if fewer exist), in evaluation order."""
    if min(n_trials, wave) < 1:
        raise ValueError("trials and wave must be positive")
    rng, errors, n_trials = (
        np.random.default_rng(seed),
        {},
        min(n_trials, 2 ** len(features) - 1),
    )
    while len(errors) < n_trials:
        batch = list(
            islice(
                _propose_subsets(errors, len(features), rng),
                min(wave, n_trials - len(errors)),
            )
        )
        errors |= zip(
            batch,
            score_fn([frozenset(compress(features, mask)) for mask in batch]),
            strict=True,
        )
    return {
        frozenset(compress(features, mask)): error for mask, error in errors.items()
    }

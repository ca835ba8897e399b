"""Improved consistent weighted sampling: MinHash for weighted sets.

Two sets draw the same sample with a probability equal to their weighted Jaccard similarity. See
Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
"""

import numpy as np

from undertone.llm.shingles import GOLDEN_GAMMA, mix

# An element's three random variables come from precomputed pools of this size, indexed by three
# bit ranges of its hash. This is as consistent as seeding an RNG per element, and far cheaper.
POOL_SIZE = 2**14
ELEMENT_BATCH_SIZE = 1024


def draw_pools(n_samples: int) -> np.ndarray:
    """Draw pools of ``r ~ Gamma(2)``, ``ln c`` with ``c ~ Gamma(2)``, and uniform ``beta``."""
    rng = np.random.default_rng(0)
    shape = (POOL_SIZE, n_samples)
    pools = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return np.array(pools, np.float32)


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, pools: np.ndarray
) -> np.ndarray:
    """Return one ``(element, level)`` hash per sample for a set of hashes with positive weights."""
    n_samples = pools.shape[2]
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = slice(start, start + ELEMENT_BATCH_SIZE)
        r, log_c, beta = (
            pool.take((elements[batch] >> shift).astype(int) % POOL_SIZE, axis=0)
            for pool, shift in zip(pools, (0, 20, 40))
        )
        level = np.floor(log_weights[batch] / r + beta)
        log_a = log_c - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=0), np.arange(n_samples)
        hashes = (
            elements[batch][min_idx[0]]
            + level[min_idx].astype(int).view(np.uint64) * GOLDEN_GAMMA
        )
        signature = np.where(log_a[min_idx] < min_log_a, hashes, signature)
        min_log_a = np.minimum(log_a[min_idx], min_log_a)
    return signature


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH key per signature and band. Keys match only if all the band's samples do."""
    positional_hashes = mix(
        mix(signatures) + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        positional_hashes.reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )

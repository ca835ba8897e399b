"""Minimal perfect hashing: map n known keys to slots 0 to n - 1 without collisions.

Keys are hashed into n buckets. Each bucket stores a seed that maps its keys to free slots; a
single-key bucket encodes the slot directly. See Belazzougui, Botelho and Dietzfelbinger, "Hash,
displace, and compress" (2009).
"""

import numpy as np

from undertone.llm.shingles import mix


def find_seeds(keys: np.ndarray) -> np.ndarray:
    """Find a seed for each bucket. ``keys`` must be one or more distinct 64-bit hashes."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys.")
    bucket_ids = (keys % n_keys).astype(np.int64)
    bucket_sizes = np.bincount(bucket_ids, minlength=n_keys)
    seeds = np.zeros(n_keys, np.int64)
    occupied = np.zeros(n_keys, bool)

    # Place the largest buckets first, while most slots are still free.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes[bucket_ids] == bucket_size)
        while len(pending):
            seeds[bucket_ids[pending]] += 1
            candidate_slots = compute_slots(keys[pending], seeds)
            _, first_indices = np.unique(candidate_slots, return_index=True)
            has_collision = np.ones(len(pending), bool)
            has_collision[first_indices] = occupied[candidate_slots[first_indices]]
            needs_retry = np.isin(
                bucket_ids[pending], bucket_ids[pending[has_collision]]
            )
            occupied[candidate_slots[~needs_retry]] = True
            pending = pending[needs_retry]
    seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return seeds


def compute_slots(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also get a slot, so callers must check the stored key."""
    seed = seeds[keys % len(seeds)]
    hashed_slots = mix(keys + seed.astype(np.uint64)) % len(seeds)
    return np.where(seed < 0, ~seed, hashed_slots.astype(np.int64))

"""Shifted Hilbert curves over random projections of a vector space."""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 16
BITS_PER_AXIS = 8
# Maximum shift of a curve's grid along each axis, in standard deviations.
MAX_SHIFT = 0.3


@dataclass(frozen=True, eq=False)
class HilbertCurves:
    """Hilbert curves, where curve ``i`` uses coordinates ``vector @ projections[i] + shifts[i]``.

    Nearby vectors separated by a grid boundary on one curve are likely to be close on another.
    """

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int) -> "HilbertCurves":
        """Fit curves whose axes are random linear combinations of the centred sample vectors."""
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        centred = sample - mean
        n_axes = min(NUM_AXES, sample.shape[1])
        directions = centred.T @ rng.standard_normal((n_curves, len(sample), n_axes))
        axes = np.linalg.qr(directions).Q
        # Use the same scale for all axes of a curve so that cells are cubes.
        scale = (centred @ axes).std(axis=(1, 2), keepdims=True)
        projections = axes / np.where(scale > 0, scale, 1)
        shifts = rng.uniform(-MAX_SHIFT, MAX_SHIFT, (n_curves, n_axes))
        return cls(projections, shifts - mean @ projections)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector on each curve, as bytes."""
        coordinates = (vectors @ self.projections).swapaxes(0, 1) + self.shifts
        # Approximate the normal CDF to spread Gaussian coordinates almost uniformly over the cells.
        normalized = (1 + np.tanh(0.85 * np.nan_to_num(coordinates))) / 2
        cells = np.minimum(
            normalized * 2**BITS_PER_AXIS, 2**BITS_PER_AXIS - 1
        ).astype(np.uint8)
        return hilbert_index(cells.reshape(-1, cells.shape[2])).reshape(cells.shape)


def hilbert_index(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of 8-bit coordinates, as big-endian bytes.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.copy()
    levels = range(BITS_PER_AXIS - 1, 0, -1)
    for level in levels:
        low_mask = 2**level - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] >> level & 1) * (2**level - 1) for level in levels]
    )
    bits_by_level = np.unpackbits(axes.T[:, None, :], axis=1)
    return np.packbits(bits_by_level.reshape(len(cells), -1), axis=1)

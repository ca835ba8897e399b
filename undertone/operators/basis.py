"""Disk-backed orthonormal basis for iterative SVD, to limit driver memory usage."""

import tempfile
import weakref

import numpy as np

# Chunk size in bytes for reading, multiplying and orthonormalizing vectors.
SLICE_BYTES = 40 * 2**20


class Basis:
    """Orthonormal rows of length ``n_terms``, in a temp file deleted on garbage collection."""

    def __init__(self, n_terms: int):
        self.n_terms, self._size = n_terms, 0
        self._file = tempfile.TemporaryFile(prefix="undertone-")
        weakref.finalize(self, self._file.close)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, rows: slice) -> np.ndarray:
        shape = rows.stop - rows.start, self.n_terms
        return np.asarray(
            np.memmap(self._file, float, "r", 8 * rows.start * self.n_terms, shape)
        )

    def slices(self, start: int, stop: int) -> list[slice]:
        """Split a row range into chunks that fit in memory."""
        chunk_rows = max(SLICE_BYTES // (8 * self.n_terms), 1)
        return [
            slice(i, min(i + chunk_rows, stop)) for i in range(start, stop, chunk_rows)
        ]

    def append(self, rows: np.ndarray) -> None:
        """Append rows, which must already be orthonormal and orthogonal to the basis."""
        self._file.seek(8 * self._size * self.n_terms)
        self._file.write(np.ascontiguousarray(rows))
        self._file.flush()
        self._size += len(rows)

    def extend(self, block: np.ndarray) -> np.ndarray:
        """Extend the basis to span ``block`` and return the block's coordinates in it.

        Adds one basis row per row of ``block``, and overwrites ``block`` in place.
        """
        coordinates = self._subtract_overlaps(block)
        # If the block is rank-deficient, a little noise supplies the missing directions.
        noise_scale = 1e-18 * (np.abs(block).max() or 1)
        rows = block + noise_scale * np.random.default_rng(len(self)).random(
            block.shape
        )
        for _ in range(3):
            rows = np.ascontiguousarray(np.linalg.qr(rows.T).Q.T)
            if np.abs(self._subtract_overlaps(rows)).max(initial=0) < 1e-9:
                break
        self.append(rows)
        return np.hstack([coordinates, block @ rows.T])

    def mix(self, coefficients: np.ndarray) -> np.ndarray:
        """Return ``coefficients @ self[0:n]``, where ``n`` is ``coefficients.shape[1]``."""
        result = np.zeros((len(coefficients), self.n_terms))
        for chunk in self.slices(0, coefficients.shape[1]):
            _add_product(result, coefficients[:, chunk], self[chunk])
        return result

    def condensed(self, coefficients: np.ndarray) -> "Basis":
        """Return a new basis with the leading rows replaced by their linear combinations.

        ``coefficients`` must have orthonormal rows and one column per replaced row.
        """
        reduced = Basis(self.n_terms)
        for chunk in self.slices(0, len(coefficients)):
            reduced.append(self.mix(coefficients[chunk]))
        for chunk in self.slices(coefficients.shape[1], len(self)):
            reduced.append(self[chunk])
        return reduced

    def _subtract_overlaps(self, block: np.ndarray) -> np.ndarray:
        coefficients = np.empty((len(block), len(self)))
        for chunk in self.slices(0, len(self)):
            rows = self[chunk]
            coefficients[:, chunk] = block @ rows.T
            _add_product(block, -coefficients[:, chunk], rows)
        return coefficients


def _add_product(out: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Compute ``out += left @ right`` in chunks to avoid a full-size temporary array."""
    for offset in range(0, out.shape[1], 8192):
        out[:, offset : offset + 8192] += left @ right[:, offset : offset + 8192]

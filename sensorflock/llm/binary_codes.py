"""Binary hashing of unit vectors with iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Centred vectors are rotated to minimise sign quantisation error, which balances the bits. As in multi-index hashing
(Norouzi et al., 2012), each code is split into disjoint substrings, one key per hash table. Codes whose Hamming
distance is below the number of tables always collide in at least one, and most codes slightly further apart do too.
"""

from dataclasses import dataclass

import numpy as np

MAX_TABLES = 256
_ROTATION_BITS = 64
_ROTATION_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000
_PRIOR_VECTORS = 16
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Codebook:
    """Maps a vector to ``tables`` substrings of ``width`` bits. ``radius`` caps the Hamming distance of candidates."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    width: int
    radius: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.mean) @ self.projection > 0).reshape(
            len(vectors), self.tables, self.width
        )
        packed = np.packbits(bits, axis=2, bitorder="little")
        return np.pad(packed, [(0, 0), (0, 0), (0, 8 - packed.shape[2])]).view("<i8")[
            :, :, 0
        ]


def learn_codebook(
    sample: np.ndarray, *, width: int, min_cosine: float, recall: float, seed: int
) -> Codebook:
    """Fit a codebook with the fewest hash tables that reach ``recall`` for pairs at exactly ``min_cosine``.

    Recall is measured on calibration pairs generated from the sample. One rotation has too few bits for all tables,
    so more are fitted from new random initialisations. If ``MAX_TABLES`` is not enough, the substrings are shortened.
    """
    rng = np.random.default_rng(seed)
    # Centring on a large group of near-duplicates would reduce their codes to noise, so deduplicate first and
    # shrink the mean of small samples towards zero.
    sample = _drop_near_duplicate_vectors(sample, min_cosine)
    mean = sample.sum(axis=0) / (len(sample) + _PRIOR_VECTORS)
    centred = sample - mean
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_ROTATION_BITS]
    reduced = (centred @ principal_axes).astype(np.float32)
    left, right = (
        vectors - mean
        for vectors in _generate_calibration_pairs(sample, min_cosine, rng)
    )
    projection = np.empty((len(mean), 0))
    bit_mismatches = np.empty((len(left), 0), bool)
    for num_bits in range(width, -1, -1):
        has_collision = np.zeros(len(left), bool)
        for num_tables in range(1, MAX_TABLES + 1):
            while projection.shape[1] < num_tables * num_bits:
                hyperplanes = principal_axes @ learn_rotation(reduced, rng)
                projection = np.hstack([projection, hyperplanes])
                bit_mismatches = np.hstack(
                    [
                        bit_mismatches,
                        (left @ hyperplanes > 0) != (right @ hyperplanes > 0),
                    ]
                )
            has_collision |= ~bit_mismatches[
                :, (num_tables - 1) * num_bits : num_tables * num_bits
            ].any(axis=1)
            if has_collision.mean() >= recall:
                hamming_distances = bit_mismatches[:, : num_tables * num_bits].sum(
                    axis=1
                )
                radius = int(hamming_distances.max() + hamming_distances.std()) + 1
                return Codebook(
                    mean,
                    projection[:, : num_tables * num_bits],
                    num_tables,
                    num_bits,
                    radius,
                )
    raise ValueError("recall cannot exceed 1")


def learn_rotation(
    centred: np.ndarray,
    rng: np.random.Generator,
    num_iterations: int = _ROTATION_ITERATIONS,
) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    dim = centred.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0].astype(centred.dtype)
    for _ in range(num_iterations):
        codes = np.copysign(1, centred @ rotation)
        # Regularise towards the previous rotation to determine the directions the sample does not span.
        u, _, vt = np.linalg.svd(centred.T @ codes + 1e-3 * rotation)
        rotation = u @ vt
    return rotation


def _drop_near_duplicate_vectors(sample: np.ndarray, cosine: float) -> np.ndarray:
    chunks = []
    for start in range(0, len(sample), _CHUNK_ROWS):
        chunk = sample[start : start + _CHUNK_ROWS]
        duplicate_mask = np.tril(
            chunk @ sample[: start + _CHUNK_ROWS].T >= cosine, start - 1
        )
        chunks.append(chunk[~duplicate_mask.any(axis=1)])
    return np.vstack(chunks)


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at the given cosine similarity by perturbing sampled vectors in directions of sample variance."""
    anchors, first, second = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = first - second + 1e-6 * rng.standard_normal(anchors.shape)
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * directions

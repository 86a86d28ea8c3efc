"""Iterative quantisation codes (Gong and Lazebnik, 2011), split into keys for Hamming search."""

import itertools
from typing import NamedTuple

import numpy as np

ROTATION_BITS = 64
_ITERATIONS = 20
# Rotations learned from one sample can coincide. The rest are random, which always helps recall.
_MAX_LEARNED_ROTATIONS = 32
# Centring balances the bits but widens angles; capping the norm limits this for unit vectors.
_MAX_CENTRE_NORM = 0.5
_NUM_CALIBRATION_PAIRS = 4000


class BinaryCoder(NamedTuple):
    """Encoder with one bit per hyperplane. Each block of ``key_bits`` bits keys one hash table."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash table keys per unit vector."""
        n_tables = self.planes.shape[1] // self.key_bits
        bits = (unit_vectors - self.centre) @ self.planes[
            :, : n_tables * self.key_bits
        ] > 0
        bit_weights = np.int32(1) << np.arange(self.key_bits, dtype=np.int32)
        return bits.reshape(len(unit_vectors), n_tables, self.key_bits) @ bit_weights


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=1)


def learn_rotation(points: np.ndarray, iterations: int = _ITERATIONS) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.eye(points.shape[1])
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_coder(
    unit_vectors: np.ndarray,
    key_bits: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> BinaryCoder:
    """Fit rotations on a sample until the hash tables reach ``target_recall`` on worst-case pairs.

    These calibration pairs have a cosine similarity of exactly ``threshold``; more similar pairs
    have higher recall. ``radius`` is set to a Hamming distance that such pairs rarely exceed.
    """
    rng = np.random.default_rng(seed)
    mean = unit_vectors.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    calibration_pairs = _sample_calibration_pairs(unit_vectors, threshold, rng)
    planes = np.empty((unit_vectors.shape[1], 0))
    for n_rotations in itertools.count():
        basis, _ = np.linalg.qr(
            rng.standard_normal((unit_vectors.shape[1], ROTATION_BITS))
        )
        if n_rotations < _MAX_LEARNED_ROTATIONS:
            sample = rng.choice(unit_vectors, min(len(unit_vectors), 2048))
            basis = basis @ learn_rotation((sample - centre) @ basis)
        planes = np.hstack([planes, basis])
        left, right = map(BinaryCoder(centre, planes, key_bits).keys, calibration_pairs)
        if (left == right).any(axis=1).mean() >= target_recall:
            distances = hamming_distance(left, right)
            radius = max(distances.max(), distances.mean() + 5 * distances.std())
            return BinaryCoder(centre, planes, key_bits, int(radius))


def _sample_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs around sampled vectors, separated along directions in which the data vary."""
    midpoints, directions = rng.choice(
        unit_vectors, _NUM_CALIBRATION_PAIRS
    ), rng.choice(unit_vectors, _NUM_CALIBRATION_PAIRS)
    if unit_vectors.shape[1] == 1:
        return midpoints, midpoints
    # Add noise so calibration does not reuse the exact points the rotations were fitted on.
    noise = rng.standard_normal((2, *midpoints.shape)) / np.sqrt(unit_vectors.shape[1])
    midpoints = l2_normalise(
        midpoints + 0.7 * np.linalg.norm(unit_vectors.std(axis=0)) * noise[0]
    )
    directions = directions + 0.1 * noise[1]
    tangents = l2_normalise(
        directions - midpoints * (directions * midpoints).sum(axis=1, keepdims=True)
    )
    half_angle = np.arccos(cosine) / 2
    return tuple(
        np.cos(half_angle) * midpoints + sign * np.sin(half_angle) * tangents
        for sign in (1, -1)
    )

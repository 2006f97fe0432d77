"""A product quantizer with inverted lists (IVF-PQ) for unit vectors (Jegou, Douze and Schmid, 2011).

The coarse quantizer is a multi-index (Babenko and Lempitsky, 2012): each list corresponds to a pair of centroids,
one for each half of the vector. This keeps the model small while the number of lists grows with the data.
"""

import math
from dataclasses import dataclass

import numpy as np

from claimtally.llm.fitting import k_means, nearest, squared_distances

_CODES_PER_SUBSPACE = 256
_CALIBRATION_PAIRS = 2000
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. The training sample is capped at ``sample_rows`` vectors and ``sample_bytes``.

    Each inverted list holds about ``list_size`` vectors. A query probes enough lists to reach the target
    ``recall`` for pairs at the similarity threshold. Recall is higher for more similar pairs.
    """

    list_size: int = 256
    subspace_dimensions: int = 8
    recall: float = 0.995
    sample_rows: int = 20_000
    sample_bytes: int = 64 * 1024 * 1024
    seed: int = 0


class Quantizer:
    """Quantizer for finding pairs at or above ``min_cosine``, fitted on a ``sample`` of ``population`` unit vectors."""

    def __init__(
        self,
        sample: np.ndarray,
        population: int,
        min_cosine: float,
        settings: IndexSettings,
    ):
        rng = np.random.default_rng(settings.seed)
        self.dimensions = sample.shape[1]
        self._radius = math.sqrt(max(2 - 2 * min_cosine, 0))
        # Training points are closer to the centroids than unseen points, so calibrate probing on held-out data.
        shuffled = rng.permutation(self.points(sample))
        n_held_out = min(_CALIBRATION_PAIRS, len(shuffled) // 4)
        calibration_points = shuffled[: max(n_held_out, 1)]
        train_points = shuffled[n_held_out:]

        centroids_per_half = math.ceil(math.sqrt(population / settings.list_size))
        self._halves = [
            k_means(half, centroids_per_half, rng)
            for half in np.array_split(train_points, 2, axis=1)
        ]
        residuals = train_points - self._centres(self.home_lists(train_points))
        subspaces = np.array_split(
            residuals, math.ceil(self.dimensions / settings.subspace_dimensions), axis=1
        )
        self._codebooks = [
            k_means(subvectors, _CODES_PER_SUBSPACE, rng) for subvectors in subspaces
        ]
        self._margin = self._sufficient_margin(
            calibration_points, min_cosine, settings.recall, rng
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad unit vectors to the index dimensions. This never increases pairwise distances."""
        points = np.zeros((len(vectors), self.dimensions), np.float32)
        points[:, : vectors.shape[1]] = vectors[:, : self.dimensions]
        return points

    def home_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the inverted list with the nearest centroid for each point."""
        first_ids, second_ids = map(
            nearest, np.array_split(points, 2, axis=1), self._halves
        )
        return first_ids * len(self._halves[1]) + second_ids

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened IDs of lists within the margin of the nearest centroid, and the count per point."""
        first_gaps, second_gaps = self._gaps(points)
        rows, first_ids = np.nonzero(first_gaps <= self._margin)
        pairs, second_ids = np.nonzero(
            second_gaps[rows] <= self._margin - first_gaps[rows, first_ids, None]
        )
        return first_ids[pairs] * len(self._halves[1]) + second_ids, np.bincount(
            rows[pairs], minlength=len(points)
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each point's residual as one byte per subspace, returning the codes and reconstruction errors."""
        residuals = points - self._centres(list_ids)
        codes = list(map(nearest, self._subspaces(residuals), self._codebooks))
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self._codebooks, codes)]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def shortlist(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the encoded vectors in a list that may match each query, using only table lookups.

        The radius is widened by each vector's reconstruction error, so by the triangle inequality no match is lost.
        """
        residuals = queries - self._centres(np.array([list_id]))
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, code in zip(
            self._subspaces(residuals), self._codebooks, codes.T
        ):
            distances += squared_distances(codebook, subvectors)[code]
        return distances.T <= np.square(self._radius + errors) + _ROUNDING_TOLERANCE

    def _subspaces(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.array_split(residuals, len(self._codebooks), axis=1)

    def _centres(self, list_ids: np.ndarray) -> np.ndarray:
        first_ids, second_ids = np.divmod(list_ids, len(self._halves[1]))
        return np.hstack([self._halves[0][first_ids], self._halves[1][second_ids]])

    def _gaps(self, points: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to every centroid minus that to the nearest centroid."""
        distances = map(
            squared_distances, np.array_split(points, 2, axis=1), self._halves
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def _sufficient_margin(
        self,
        points: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> float:
        """Calibrate the probe margin on synthetic pairs made by rotating points by the maximum allowed angle.

        A pair counts as found if either point probes the other's list. Each point is rotated towards another
        sample point, since real pairs differ along the directions in which the data varies.
        """
        anchors, directions = points[
            rng.integers(len(points), size=(2, _CALIBRATION_PAIRS))
        ]
        directions += _ROUNDING_TOLERANCE * rng.standard_normal(
            anchors.shape, np.float32
        )
        directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
        directions /= (
            np.linalg.norm(directions, axis=1, keepdims=True)
            + np.finfo(np.float32).tiny
        )
        rotated = (
            min_cosine * anchors + math.sqrt(max(1 - min_cosine**2, 0)) * directions
        )

        def required_margin(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
            centroid_ids = np.divmod(self.home_lists(targets), len(self._halves[1]))
            return sum(
                gaps[np.arange(len(ids)), ids]
                for gaps, ids in zip(self._gaps(queries), centroid_ids)
            )

        return (
            float(
                np.quantile(
                    np.minimum(
                        required_margin(anchors, rotated),
                        required_margin(rotated, anchors),
                    ),
                    recall,
                )
            )
            + _ROUNDING_TOLERANCE
        )

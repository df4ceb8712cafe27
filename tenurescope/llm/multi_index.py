"""Inverted multi-index (Babenko and Lempitsky, 2012): product quantization of unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, one from each. A
vector's primary cell is its nearest one. Its gap to another cell is the squared distance to that
cell minus the squared distance to the primary cell.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenurescope.llm.words import concat_ranges

_LLOYD_STEPS, _ROWS_AT_ONCE = 10, 2048


@dataclass(frozen=True)
class MultiIndex:
    """A multi-probe index in which a vector probes every cell whose gap is at most `reach`.

    Two vectors are compared if they share a primary cell, or if the one with the lower primary
    cell id probes the other's. `recall` is the fraction of true matches found, if it was measured.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0
    recall: float | None = None

    @classmethod
    def train(
        cls, unit_vectors: np.ndarray, max_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train a codebook of up to `max_codewords` for each half by running k-means on a sample."""
        halves = np.array_split(unit_vectors, 2, axis=1)
        return cls(tuple(_k_means(half, max_codewords, rng) for half in halves))

    @property
    def width(self) -> int:
        """The number of vector dimensions the index uses."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def traverse(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows that still have a cell within `reach`, and the next cell each one probes.

        Uses the multi-sequence algorithm. The first step yields every row's primary cell. With the
        codewords of both halves ranked by gap, the next cell is the minimum of a frontier that
        holds one cell for each first-half rank.
        """
        gaps = self._gaps(unit_vectors)
        first_codes, second_codes = (
            half.argsort(axis=1, kind="stable") for half in gaps
        )
        first_gaps, second_gaps = (np.sort(half, axis=1) for half in gaps)
        second_gaps = np.pad(second_gaps, ((0, 0), (0, 1)), constant_values=np.inf)
        rows = np.arange(len(unit_vectors))
        frontier = np.zeros(first_gaps.shape, np.int64)
        n_open = 1
        while len(rows):
            frontier_gaps = (
                first_gaps[rows, :n_open]
                + second_gaps[rows[:, None], frontier[rows, :n_open]]
            )
            in_reach = frontier_gaps.min(axis=1) <= self.reach
            rows = rows[in_reach]
            ranks = frontier_gaps.argmin(axis=1)[in_reach]
            paired_codes = second_codes[rows, frontier[rows, ranks]]
            yield rows, self._cell(first_codes[rows, ranks], paired_codes)
            frontier[rows, ranks] += 1
            n_open += 1

    def reach_needed(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the minimum `reach` at which each pair of rows is compared."""
        gaps = self._gaps(unit_vectors)
        codes = [half.argmin(axis=1) for half in gaps]
        primary_cells = self._cell(*codes)
        query, target = np.where(
            primary_cells[left] < primary_cells[right], [left, right], [right, left]
        )
        return sum(half[query, nearest[target]] for half, nearest in zip(gaps, codes))

    def _cell(self, first_codes: np.ndarray, second_codes: np.ndarray) -> np.ndarray:
        return first_codes * len(self.codebooks[1]) + second_codes

    def _gaps(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        distances = map(
            _shifted_squared_distances,
            np.array_split(unit_vectors, 2, axis=1),
            self.codebooks,
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough for pairwise matrix multiplication."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def normalise_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors in double precision, then truncate or zero-pad them to `width`."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths.cumsum() - lengths
    clipped_lengths = lengths.clip(max=width)
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    _, exponents = np.frexp(np.maximum.reduceat(abs(values), starts))
    values = np.ldexp(values, -exponents.repeat(lengths))
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)
    unit_vectors = np.zeros((len(lengths), width))
    unit_vectors[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(starts, clipped_lengths)
    ]
    return unit_vectors


def sample_neighbours_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour for each row at exactly the given cosine similarity.

    Each neighbour is offset towards another row, to mimic real neighbours.
    """
    orthogonal = rng.permutation(unit_vectors) + rng.normal(0, 1e-6, unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _shifted_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances, minus each point's squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which rarely seeds a tight cluster twice."""
    seeds = [points[0]]
    distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < max_clusters and distances.any():
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
    centres, chunks = np.array(seeds), np.array_split(
        points, len(points) // _ROWS_AT_ONCE + 1
    )
    for _ in range(_LLOYD_STEPS):
        nearest = np.concatenate(
            [
                _shifted_squared_distances(chunk, centres).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres

"""Build a sequence packing plan from a histogram of chunk sizes.

Sizes and capacity are measured in units of a few tokens. A packing pattern lists the chunk sizes in one sequence in
descending order, and a plan maps each pattern to a sequence count. Plan size depends on the capacity, not the corpus.
Implements least-squares histogram packing from Krell et al., "Efficient sequence packing without cross-contamination".
"""

from collections import Counter, defaultdict

import numpy as np

PackingPattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_sequences(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Return a plan that packs exactly `histogram[size]` chunks of each size. The last index is the capacity."""
    sizes, multiplicities = exact_fills(np.flatnonzero(histogram), len(histogram) - 1)
    repeats = non_negative_least_squares(sizes, multiplicities, histogram.astype(float))
    plan, remaining = Counter(), histogram.copy()
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = np.repeat(sizes[idx], multiplicities[idx])
        unique_sizes, counts = np.unique(pattern, return_counts=True)
        if n_sequences := min(
            round(repeats[idx]), int((remaining[unique_sizes] // counts).min())
        ):
            plan[tuple(sorted(pattern.tolist(), reverse=True))] += n_sequences
            remaining[unique_sizes] -= n_sequences * counts
    return plan + best_fit_decreasing(remaining)


def exact_fills(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate combinations of `sizes` that exactly fill a sequence, each as three sizes and their multiplicities.

    Covers three distinct sizes used once each, plus any multiples of one or two sizes so short chunks can fill it too.
    """
    size_set, patterns = set(sizes.tolist()), []
    for large in size_set:
        if capacity % large == 0:
            patterns.append((large, 0, 0, capacity // large, 0, 0))
        smaller = sizes[sizes < large]
        for n_large in range(1, (capacity - 1) // large + 1):
            gap = capacity - n_large * large
            patterns += [
                (large, small, 0, n_large, gap // small, 0)
                for small in smaller[gap % smaller == 0].tolist()
            ]
        pairs = zip(
            smaller.tolist(), (capacity - large - smaller).tolist(), strict=True
        )
        patterns += [
            (large, middle, small, 1, 1, 1)
            for middle, small in pairs
            if small < middle and small in size_set
        ]
    table = np.array(sorted(patterns), np.int64).reshape(-1, 6)
    return table[:, :3], table[:, 3:]


def non_negative_least_squares(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the `x >= 0` minimising `|A @ x - target|`, where column `j` of sparse `A` has `values[j]` at `rows[j]`.

    Uses the Lawson-Hanson active-set method. The inverse Gram matrix is updated incrementally as columns enter and
    leave the active set. Stops when no column can reduce the residual further.
    """
    norms = np.linalg.norm(values, axis=1)
    unit_values = values / norms[:, None]

    def rmatvec(vector: np.ndarray, columns: np.ndarray | slice) -> np.ndarray:
        return np.einsum("ij,ij->i", unit_values[columns], vector[rows[columns]])

    def matvec(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows[columns].ravel(),
            (unit_values[columns] * weights[:, None]).ravel(),
            len(target),
        )

    active, weights, gram_inv = np.empty(0, np.int64), np.empty(0), np.empty((0, 0))
    residual, error = target, np.inf
    while len(rows) and residual @ residual < error:
        error = residual @ residual
        correlations = rmatvec(residual, slice(None))
        entering = correlations.argmax(keepdims=True)
        gram_column = rmatvec(matvec(entering, np.ones(1)), active)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = 1 - gram_column @ direction[:-1]
        if (
            correlations.max() <= _TOLERANCE * target.max()
            or schur_complement <= _TOLERANCE
        ):
            break
        gram_inv = np.pad(gram_inv, (0, 1))
        gram_inv += np.outer(direction / schur_complement, direction)
        active, weights = np.append(active, entering), np.append(weights, 0)

        while ((solution := gram_inv @ rmatvec(target, active)) < 0).any():
            step_sizes = np.divide(
                weights,
                weights - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            leaving = step_sizes.argmin()
            gram_inv -= np.outer(
                gram_inv[leaving] / gram_inv[leaving, leaving], gram_inv[leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            weights = np.delete(
                weights + step_sizes[leaving] * (solution - weights), leaving
            ).clip(0)
            active = np.delete(active, leaving)
        weights, residual = solution, target - matvec(active, solution)
    return np.bincount(active, weights, len(rows)) / norms


def best_fit_decreasing(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Assign each chunk, largest first, to the tightest-fitting sequence. Identical sequences are updated in bulk."""
    capacity = len(histogram) - 1
    by_slack: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            slack = min(
                (
                    slack
                    for slack, groups in by_slack.items()
                    if groups and slack >= size
                ),
                default=capacity,
            )
            pattern, n_available = (
                by_slack[slack].pop() if slack < capacity else ((), remaining)
            )
            per_sequence = min(slack // size, remaining)
            n_used = min(n_available, remaining // per_sequence)
            if pattern and n_used < n_available:
                by_slack[slack].append((pattern, n_available - n_used))
            by_slack[slack - per_sequence * size].append(
                (pattern + (size,) * per_sequence, n_used)
            )
            remaining -= per_sequence * n_used
    plan = Counter()
    for groups in by_slack.values():
        for pattern, n_sequences in groups:
            plan[pattern] += n_sequences
    return plan

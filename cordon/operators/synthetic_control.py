"""The mix of comparison series that is closest to a treated one."""

from __future__ import annotations

import numpy as np


def closest_mix(target: np.ndarray, donors: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """Weights of the donors (columns), none negative and adding up to 1, with the least squared distance to ``target``.

    The mixes form a polytope around the donors, and the one nearest to the target is found
    exactly: donors join while one lies nearer to the target's side than the current mix, and
    leave when the best mix of those that joined would need a negative weight.
    """
    gaps = (donors - target[:, None]).T
    scale = max(1.0, float((gaps**2).sum(axis=1).max()))
    joined = [int((gaps**2).sum(axis=1).argmin())]
    weights, before = np.ones(1), np.inf
    while True:
        mix = weights @ gaps[joined]
        towards = gaps @ mix
        nearest = int(towards.argmin())
        if nearest in joined or towards[nearest] >= mix @ mix - tolerance * scale or mix @ mix >= before:
            break
        before = mix @ mix
        joined.append(nearest)
        weights = np.append(weights, 0.0)
        while True:
            best = _free_mix(gaps[joined])
            if (best > tolerance).all():
                weights = best
                break
            falls = best <= tolerance
            step = min(1.0, float((weights[falls] / np.maximum(weights[falls] - best[falls], 1e-300)).min()))
            weights = weights + step * (best - weights)
            stays = weights > tolerance
            joined, weights = [j for j, s in zip(joined, stays, strict=True) if s], weights[stays] / weights[stays].sum()
    out = np.zeros(len(gaps))
    out[joined] = weights
    return out


def _free_mix(points: np.ndarray) -> np.ndarray:
    """Weights adding up to 1, of any sign, whose mix of the points is nearest to the origin."""
    n = len(points)
    system = np.ones((n + 1, n + 1))
    system[:n, :n], system[n, n] = points @ points.T, 0.0
    return np.linalg.lstsq(system, np.append(np.zeros(n), 1.0), rcond=None)[0][:n]

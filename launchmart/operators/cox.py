"""Cox regression: what makes an event come sooner.

A step of the fit needs, at every duration, sums over all subjects still at risk. Spark
sums the subjects by duration, and only those sums, one row per distinct duration, are
added up from the longest down and solved for the next step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 50
#: Share of its first value below which the information counts as none.
FLAT = 1e-10


class CoxFit(NamedTuple):
    """``coefficients`` and ``errors`` are None without a unique finite solution."""

    subjects: int
    events: int
    coefficients: list[float] | None
    errors: list[float] | None


def risk_sums(subjects: DataFrame, factors: list[str], centre: np.ndarray, scale: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per duration, longest first: events, their factors' sum, and the weighted moments of all subjects and of those with the event."""
    x = [(F.col(f) - float(c)) / float(s) for f, c, s in zip(factors, centre, scale)]
    weight = F.exp(sum((v * float(b) for v, b in zip(x, at)), F.lit(0.0)))
    moments = [weight, *[weight * v for v in x], *[weight * v * u for v in x for u in x]]
    event = F.col("event").cast("double")
    sums = [F.sum(event), *[F.sum(event * v) for v in x], *[F.sum(m) for m in moments], *[F.sum(event * m) for m in moments]]
    rows = subjects.groupBy("duration").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).orderBy(F.desc("duration")).collect()
    table, p = np.array([tuple(r)[1:] for r in rows], dtype=float), len(factors)
    events, total, every, tied = np.split(table, [1, 1 + p, 2 + 2 * p + p * p], axis=1)
    return events[:, 0].astype(int), total, np.cumsum(every, axis=0), tied


def derivatives(sums: tuple[np.ndarray, ...], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The partial log-likelihood, its slope and the observed information, with Efron's weights for tied durations."""
    p = len(at)
    value, slope, information = 0.0, np.zeros(p), np.zeros((p, p))
    for n, total, every, tied in zip(*sums):
        if n:
            left = every - np.arange(n)[:, None] / n * tied
            mean = left[:, 1 : 1 + p] / left[:, :1]
            value += total @ at - np.log(left[:, 0]).sum()
            slope += total - mean.sum(axis=0)
            information += (left[:, 1 + p :] / left[:, :1]).sum(axis=0).reshape(p, p) - mean.T @ mean
    return value, slope, information


def fit_cox(subjects: DataFrame, factors: list[str], tolerance: float = 1e-9) -> CoxFit:
    """Fit ``subjects`` (duration, event, and the ``factors``) by Newton's method, until a step changes no coefficient by more than ``tolerance``.

    Coefficients are per unit of each factor. Factors are centred and scaled while
    fitting, which changes neither the solution nor its information. A step that
    lowers the likelihood is halved. A factor without variation, factors that say the
    same, or a factor that orders the events perfectly leave no unique solution.
    """
    spread = subjects.agg(F.count(F.lit(1)), F.count_if("event"), *[F.avg(f) for f in factors], *[F.stddev_pop(f) for f in factors]).first()
    (n, events), (centre, scale) = spread[:2], np.array([v or 0.0 for v in spread[2:]]).reshape(2, -1)
    nothing = CoxFit(n, events, None, None)
    if not events or (scale <= FLAT * np.maximum(1, abs(centre))).any():
        return nothing
    look = lambda at: derivatives(risk_sums(subjects, factors, centre, scale, at), at)
    at = np.zeros(len(factors))
    value, slope, information = look(at)
    least = FLAT * np.linalg.eigvalsh(information).max()
    for _ in range(MOST_STEPS):
        if np.linalg.eigvalsh(information).min() <= least:
            return nothing
        step = np.linalg.solve(information, slope)
        found = look(at + step)
        while found[0] < value - 1e-9 * abs(value) and abs(step / scale).max() > tolerance:
            step = step / 2
            found = look(at + step)
        at, (value, slope, information) = at + step, found
        if abs(step / scale).max() <= tolerance:
            return CoxFit(n, events, (at / scale).tolist(), (np.sqrt(np.diag(np.linalg.inv(information))) / scale).tolist())
    return nothing

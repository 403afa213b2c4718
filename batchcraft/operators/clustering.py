"""K-Means (Lloyd's algorithm) with given starting centres and a kept history.

Points stay distributed; only centres travel.  Each step assigns every point
to its nearest centre inside one projection (the centres are k literal
structs, and ``least`` over ``(squared distance, cluster_id)`` picks the
nearest, ties to the lowest id), then a partial-then-final
aggregation reduces the points to k rows of (count, coordinate sums, squared
error).  Only those k rows reach the driver, so a step costs one scan of the
points whatever their number.  Several runs (different k, or different
starting centres) share one scan per step.

Distances are squared Euclidean in double precision.  A cluster that loses
all its points keeps its centre with 0 members.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchcraft.functions.expressions import seeded_hash


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    coords: tuple[float, ...]
    n: int = 0


def centres_from_rows(df: DataFrame, coords: Sequence[str] = ("x", "y")) -> list[Centre]:
    """Collect a small centre table (``cluster_id`` plus coordinates)."""
    rows = df.select("cluster_id", *coords).orderBy("cluster_id").collect()
    return [Centre(int(r["cluster_id"]), tuple(float(r[c]) for c in coords)) for r in rows]


def nearest(centres: Sequence[Centre], coords: Sequence[str] = ("x", "y")) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest centre to the row's point.

    One ``(squared distance, id)`` struct per centre, and ``least`` of them:
    the smallest distance wins and an exact tie goes to the lowest id.  The
    expression stays inside whole-stage code generation (a higher-order
    ``transform`` over an array of centres would be evaluated row by row).
    """
    def dist(c: Centre) -> Column:
        total = None
        for p, v in zip(coords, c.coords):
            diff = F.col(p) - F.lit(float(v))
            total = diff * diff if total is None else total + diff * diff
        return F.struct(total.alias("d2"), F.lit(c.cluster_id).alias("cluster_id"))
    structs = [dist(c) for c in centres]
    return structs[0] if len(structs) == 1 else F.least(*structs)


def assign(points: DataFrame, centres: Sequence[Centre], coords: Sequence[str] = ("x", "y"),
           key: str = "point_id") -> DataFrame:
    """``key, cluster_id`` of every point's nearest centre (no shuffle)."""
    return points.select(key, nearest(centres, coords)["cluster_id"].alias("cluster_id"))


def _reduce_runs(points: DataFrame, runs: Mapping[object, Sequence[Centre]],
                 coords: Sequence[str]) -> dict[object, list[tuple[Centre, float]]]:
    """For every run, assign all points to its centres and return, per
    centre, the updated centre (mean of members, or the old one if empty)
    with its member count, together with the squared error of the members
    against the old centre.  One scan for all runs."""
    keys = list(runs)
    if len(keys) == 1:
        single = F.struct(F.lit(0).alias("run"), nearest(runs[keys[0]], coords).alias("best"))
        exploded = points.select(*coords, single.alias("_a"))
    else:
        per_run = F.array(*[F.struct(F.lit(i).alias("run"), nearest(runs[k], coords).alias("best"))
                            for i, k in enumerate(keys)])
        exploded = points.select(*coords, F.explode(per_run).alias("_a"))
    stats = exploded.groupBy(F.col("_a.run").alias("run"),
                             F.col("_a.best.cluster_id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_a.best.d2").alias("sse"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(coords)])
    got = {(r["run"], r["cluster_id"]): r for r in stats.collect()}
    out: dict[object, list[tuple[Centre, float]]] = {}
    for i, k in enumerate(keys):
        updated = []
        for c in runs[k]:
            r = got.get((i, c.cluster_id))
            if r is None:
                updated.append((Centre(c.cluster_id, c.coords, 0), 0.0))
            else:
                updated.append((Centre(c.cluster_id, tuple(float(r[f"m{j}"]) for j in range(len(coords))),
                                       int(r["n"])), float(r["sse"])))
        out[k] = updated
    return out


def step(points: DataFrame, centres: Sequence[Centre],
         coords: Sequence[str] = ("x", "y")) -> list[Centre]:
    """One Lloyd update: member count and mean of each cluster."""
    return [c for c, _ in _reduce_runs(points, {0: centres}, coords)[0]]


def fit_many(points: DataFrame, starts: Mapping[object, Sequence[Centre]], iterations: int,
             coords: Sequence[str] = ("x", "y"), with_error: bool = False):
    """Run several K-Means runs for ``iterations`` steps with no early stop.

    Returns ``{run: [centres of iteration 0, 1, ..., iterations]}``; with
    ``with_error`` also ``{run: [(n, sse) per centre of iteration t, for the
    assignment to those centres]}`` for t in 0..iterations, which costs one
    extra scan.
    """
    cached = points.select(*coords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        history = {k: [list(v)] for k, v in starts.items()}
        errors: dict[object, list[list[tuple[int, float]]]] = {k: [] for k in starts}
        steps = iterations + 1 if with_error else iterations
        for t in range(steps):
            current = {k: h[-1] for k, h in history.items()}
            reduced = _reduce_runs(cached, current, coords)
            for k, pairs in reduced.items():
                errors[k].append([(c.n, sse) for c, sse in pairs])
                if t < iterations:
                    history[k].append([c for c, _ in pairs])
        return (history, errors) if with_error else history
    finally:
        cached.unpersist()


def fit(points: DataFrame, start: Sequence[Centre], iterations: int,
        coords: Sequence[str] = ("x", "y")) -> list[list[Centre]]:
    """Centres of iterations 0..``iterations`` of one run."""
    return fit_many(points, {0: start}, iterations, coords)[0]


def init_centres(points: DataFrame, k: int, seed: int, coords: Sequence[str] = ("x", "y"),
                 key: str = "point_id") -> list[tuple[int, Centre]]:
    """Pick ``k`` points with pairwise different coordinates, repeatably.

    Points are ranked by a seeded hash of their key, which does not depend on
    partitioning; the first ``k`` distinct coordinates in that order win.
    Each coordinate pair stands with its first point, and only ``k`` of these
    reach the driver.
    """
    first = (points.select(key, *coords, seeded_hash(seed, key).alias("_h"))
             .groupBy(*coords).agg(F.min(F.struct("_h", key)).alias("_first")).orderBy("_first").limit(k).collect())
    return [(int(r["_first"][key]), Centre(n, tuple(float(r[c]) for c in coords))) for n, r in enumerate(first, 1)]


def _farthest(points: DataFrame, centres: Sequence[Centre], coords: Sequence[str]) -> tuple[float, tuple[float, ...]]:
    """Squared distance and coordinates of the point farthest from its nearest centre."""
    far = points.select(nearest(centres, coords)["d2"].alias("_d2"), *coords).agg(
        F.max(F.struct("_d2", *coords)).alias("far")).first()["far"]
    return far["_d2"], tuple(far[c] for c in coords)


def settle(points: DataFrame, k: int, coords: Sequence[str] = ("x", "y"), weight: str = "n",
           tolerance: float = 1e-9) -> list[Centre]:
    """Up to ``k`` centres of points that count ``weight`` times, moved until they stay.

    The first centre is the heaviest point, and each further one the point
    farthest from those before it, so the rows' order does not matter.  A
    centre that loses all its points starts again at the farthest one.  There
    are fewer than ``k`` centres only if there are fewer different points.
    """
    cached = points.select(*coords, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        heaviest = cached.agg(F.max(F.struct(weight, *coords)).alias("p")).first()["p"]
        if heaviest is None:
            return []
        centres = [Centre(1, tuple(heaviest[c] for c in coords))]
        while len(centres) < k:
            distance, place = _farthest(cached, centres, coords)
            if distance == 0:
                break
            centres.append(Centre(len(centres) + 1, place))
        while True:
            means = cached.groupBy(nearest(centres, coords)["cluster_id"].alias("cluster_id")).agg(
                F.sum(weight).alias("n"),
                *[(F.sum(F.col(c) * F.col(weight)) / F.sum(weight)).alias(f"m{i}") for i, c in enumerate(coords)])
            moved = {r["cluster_id"]: Centre(r["cluster_id"], tuple(r[f"m{i}"] for i in range(len(coords))), r["n"])
                     for r in means.collect()}
            for c in centres:
                if c.cluster_id not in moved:
                    moved[c.cluster_id] = Centre(c.cluster_id, _farthest(cached, list(moved.values()), coords)[1])
            still = all(abs(a - b) <= tolerance for c in centres
                        for a, b in zip(c.coords, moved[c.cluster_id].coords))
            centres = [moved[c.cluster_id] for c in centres]
            if still:
                return centres
    finally:
        cached.unpersist()

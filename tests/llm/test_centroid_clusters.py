import hashlib
import math

import numpy as np

from contrail.llm.centroid_clusters import Rotation, cluster_vectors, nearest


def clusters_by_definition(rows, width, clusters, rounds, seed):
    """The same clusters from plain whole numbers, vector by vector."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (at, _) in zip(kept, found, strict=True) if at == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    inertia = [sum(d for at, d in found if at == c) for c in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (c, d) in zip(kept, found, strict=True))


def clustered(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    return sorted(tuple(row) for row in cluster_vectors(table, **options).collect())


def test_clusters_equal_their_definition(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 12))
    vectors = (centres[rng.integers(0, 5, 400)] * 0.4 + rng.normal(size=(400, 12)) * 0.1).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[7][1]) for i in range(60)]
    rows += [(1000, None), (1001, []), (1002, [0.5] * 11), (1003, [0.5] * 11 + [None]), (1004, [0.5] * 11 + [math.nan]),
             (1005, [math.inf] + [0.5] * 11), (1006, [0.0] * 12)]
    for rounds in (0, 2, 10):
        options = {"width": 12, "clusters": 6, "rounds": rounds, "seed": 3}
        got = clustered(spark, [(*row, "x") for row in rows], **options)
        assert got == clusters_by_definition(rows, **options)


def test_few_vectors_ties_and_none(spark):
    rows = [(1, [0.0, 1.0], ""), (2, [0.0, -1.0], ""), (3, [0.0, 0.0], "")]
    options = {"width": 2, "clusters": 8, "rounds": 0}
    assert clustered(spark, rows, **options) == clusters_by_definition([r[:2] for r in rows], **options, seed=3)
    same = clustered(spark, [(i, [0.25, 0.5], "") for i in range(20)], width=2)
    assert {row[1:5] for row in same} == {(0, 0, 0, 0)}
    assert clustered(spark, [(1, None, "")], width=2) == []


def test_bounds_never_hide_the_nearest_centroid():
    """Centroids that differ by one unit, far from the origin, seen through rounded coordinates."""
    rng = np.random.default_rng(2)
    centroids = np.full((8, 16), 90_000_000) + rng.integers(0, 2, (8, 16))
    vectors = np.full((500, 16), 90_000_000) + rng.integers(-1, 3, (500, 16))
    rotation = Rotation(np.zeros(16), np.linalg.qr(rng.normal(size=(16, 16)))[0][:, :4])
    leading, rest = (x.astype(np.float32).astype(float) for x in rotation.apply(vectors.astype(float)))
    cluster, distance = nearest(vectors, leading, rest, centroids, rotation)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()

"""Clusters of jobs: their stated quality, against own runs of k-means."""

from __future__ import annotations

import numpy as np

from phasewise.plans.clusters import job_io_clusters, job_profiles
from phasewise.sources import tables
from tests.conftest import data_dir

SCHEMA = "patterns array<string>, npatterns int, jobs array<string>, njobs int, duration double"


def lloyd(x: np.ndarray, k: int, seed: int) -> float:
    """Sum of squared distances that one plain run of k-means reaches."""
    draw = np.random.default_rng(seed)
    centres = [x[draw.integers(len(x))]]
    while len(centres) < k:  # far points first
        gap = np.min([((x - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(x[draw.choice(len(x), p=gap / gap.sum())])
    centres = np.array(centres)
    for _ in range(100):
        own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
    return ((x - centres[own]) ** 2).sum()


def test_clusters_keep_their_bounds(spark):
    phases = tables.read_phases(spark, data_dir("sf0.01"))
    profiles = {r.job: np.array(r.profile) for r in job_profiles(phases).collect()}
    rows = job_io_clusters(phases).collect()
    assert sorted(profiles) == sorted(r.job for r in rows)
    x, own = np.array([profiles[r.job] for r in rows]), np.array([r.cluster for r in rows])
    assert np.allclose(x.sum(axis=1), 1) and set(own) == set(range(8))
    centres = np.array([x[own == c].mean(axis=0) for c in range(8)])
    apart = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert np.allclose(apart[np.arange(len(x)), own], [r.distance for r in rows], atol=1e-9)
    assert (apart[np.arange(len(x)), own] <= apart.min(axis=1) + 1e-9).mean() >= 0.98
    assert sum(r.distance ** 2 for r in rows) <= 1.15 * min(lloyd(x, 8, seed) for seed in range(10))


def test_few_profiles(spark):
    rows = [(["1"], 1, ["a", "b"], 2, 5.0), (["1", "2"], 2, ["c"], 1, 5.0), (["2"], 1, ["d"], 1, -1.0), (["2"], 1, ["e"], 1, 0.0)]
    got = {r.job: (r.cluster, r.distance) for r in job_io_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"a", "b", "c"} and got["a"] == got["b"] != got["c"] and got["a"][1] == 0
    assert job_io_clusters(spark.createDataFrame([], SCHEMA)).collect() == []

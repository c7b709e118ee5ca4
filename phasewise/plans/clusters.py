"""Groups of jobs that use the file system alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.plans.attribution import job_pattern_time
from phasewise.session import checkpoint_dir


def job_profiles(phases: DataFrame) -> DataFrame:
    """``job, profile``: how each job's time divides among the access patterns,
    as an array in order of pattern. Jobs without time in sum are left out.

    There is a small, fixed number of patterns, so their list is collected.
    """
    times = job_pattern_time(phases).where("job IS NOT NULL AND pattern IS NOT NULL")
    patterns = sorted(r.pattern for r in times.select("pattern").distinct().collect())
    totals = times.groupBy("job").agg(F.sum("total").alias("sum"), F.map_from_entries(F.collect_list(F.struct("pattern", "total"))).alias("by"))
    parts = [F.coalesce(F.try_element_at("by", F.lit(p)), F.lit(0.0)) / F.col("sum") for p in patterns]
    return totals.where("sum > 0").select("job", F.array(*parts).alias("profile") if parts else F.array(F.lit(0.0)).alias("profile"))


def job_io_clusters(phases: DataFrame, k: int = 8, starts: int = 5, rounds: int = 60) -> DataFrame:
    """``job, cluster, distance``: jobs in ``k`` clusters of similar profiles,
    and how far each profile is from the mean of its cluster.

    Every job counts alike, however long its time. Spark's k-means draws its
    starting centres far apart, in parallel; the best of several starts wins.
    With fewer different profiles than ``k``, each is a cluster of its own.
    """
    checkpoint_dir(phases.sparkSession)
    jobs = job_profiles(phases).withColumn("features", array_to_vector("profile")).checkpoint()
    different = jobs.select("profile").distinct().limit(k + 1).count()
    if different <= k:
        names = jobs.select("profile").distinct().collect()
        numbers = phases.sparkSession.createDataFrame([(r.profile, i) for i, r in enumerate(names)], "profile array<double>, cluster int")
        return jobs.join(numbers, "profile").select("job", "cluster", F.lit(0.0).alias("distance"))

    models = [KMeans(k=k, seed=seed, maxIter=rounds, tol=1e-6, initSteps=5).fit(jobs) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(jobs).select("job", "profile", F.col("prediction").alias("cluster"))
    size = len(best.clusterCenters()[0])
    centres = placed.groupBy("cluster").agg(F.array(*[F.avg(F.col("profile")[i]) for i in range(size)]).alias("centre"))
    apart = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return placed.join(F.broadcast(centres), "cluster").select("job", "cluster", F.sqrt(apart).alias("distance"))

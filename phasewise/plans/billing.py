"""File system time charged to those who used it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.tokens import token_set
from phasewise.operators import filters
from phasewise.plans.scheduler import latest_job_records


def project_io_bill(phases: DataFrame, records: DataFrame) -> DataFrame:
    """A bill that adds up to the time spent: ``level, project, user_name, jobs,
    charged, percent``.

    A phase's duration is divided equally among the jobs it lists, and each part
    is charged to the project and user of the job's current record; both are
    null for jobs without one. Level ``user`` has a row per project and user,
    ``project`` one per project, and ``all`` the total, which is 0 without
    phases. Exact repeats of a phase are charged once.
    """
    used = filters.phases_with_jobs(phases).where(F.col("duration") > 0).where(F.col("duration") < F.lit(float("inf")))
    rows = filters.exact_repeats_removed(used).select("duration", token_set("jobs").alias("jobs"))
    charged = rows.select(F.explode("jobs").alias("job"), (F.col("duration") / F.size("jobs")).alias("part")) \
        .groupBy("job").agg(F.sum("part").alias("charged"))
    payers = latest_job_records(records).select(F.col("job_id").cast("string").alias("job"), "project", "user_name")
    users = charged.join(payers, "job", "left").groupBy("project", "user_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("charged").alias("charged"))
    sums = F.sum("jobs").alias("jobs"), F.sum("charged").alias("charged")
    total = users.agg(F.coalesce(F.sum("jobs"), F.lit(0)).alias("jobs"), F.coalesce(F.sum("charged"), F.lit(0.0)).alias("charged"))
    nobody = F.lit(None).cast("string")
    bill = users.select(F.lit("user").alias("level"), "project", "user_name", "jobs", "charged").unionByName(
        users.groupBy("project").agg(*sums).select(F.lit("project").alias("level"), "project", nobody.alias("user_name"), "jobs", "charged")
    ).unionByName(total.select(F.lit("all").alias("level"), nobody.alias("project"), nobody.alias("user_name"), "jobs", "charged"))
    return bill.crossJoin(F.broadcast(total.select(F.col("charged").alias("__all")))).withColumn(
        "percent", F.try_divide(F.col("charged") * 100, F.col("__all"))).drop("__all")

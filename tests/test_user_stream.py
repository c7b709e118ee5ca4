"""Time per user from two streams, whatever arrives first. Rows are made up."""

from __future__ import annotations

from datetime import datetime

from phasewise.schema import JOB_RECORDS, PHASES
from phasewise.streaming import jobs, sources
from tests.conftest import assert_same_rows


def test_later_records_move_time(spark, scratch_dir):
    folders = {name: f"{scratch_dir}/{name}" for name in ("phases", "records")}

    def arrive(phases=(), records=()):
        at = datetime(2026, 3, 2)
        spark.createDataFrame([("t", 0, 1, d, ["1"], 1, list(own), len(own), [], 0, at) for d, own in phases], PHASES) \
            .coalesce(1).write.mode("append").parquet(folders["phases"])
        spark.createDataFrame([(j, user, None, "n", 1, datetime(2026, 3, day), None, None, "DONE", 0) for j, user, day in records], JOB_RECORDS) \
            .coalesce(1).write.mode("append").parquet(folders["records"])
        jobs.start_user_io_time(sources.phase_stream(spark, folders["phases"]), sources.job_record_stream(spark, folders["records"]),
                                f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        return jobs.read_user_io_time(spark, f"{scratch_dir}/out").collect()

    assert_same_rows(arrive([(5.0, ["1", "2"]), (7.0, ["1", "1"]), (None, ["3"])]), [(None, 2, 24.0)])
    assert_same_rows(arrive(records=[(1, " Ann", 5), (9, "eve", 1)]), [(None, 1, 5.0), ("ann", 1, 19.0)])
    assert_same_rows(arrive([(1.0, ["1"])], [(1, "bob", 4), (2, "bob", 4)]), [("ann", 1, 20.0), ("bob", 1, 5.0)])
    assert_same_rows(arrive(records=[(1, "BOB", 6)]), [("bob", 2, 25.0)])
    # Each batch holds the users' whole time, not what it changed.
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/out/batch_id=3").select("user_name", "jobs", "total").collect(), [("bob", 2, 25.0)])


def test_small_files_share_a_micro_batch(spark, scratch_dir):
    at, landing = datetime(2026, 3, 2), f"{scratch_dir}/phases"
    rows = [("t", 0, 1, float(i), ["1"], 1, ["7"], 1, [], 0, at) for i in range(6)]
    spark.createDataFrame(rows, PHASES).repartition(6).write.option("maxRecordsPerFile", 1).parquet(landing)
    jobs.start_job_time_totals(sources.phase_stream(spark, landing), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    updates = spark.read.parquet(f"{scratch_dir}/out")
    assert_same_rows(updates.select("batch_id", "job", "total", "phases").collect(), [(0, "7", 15.0, 6)])

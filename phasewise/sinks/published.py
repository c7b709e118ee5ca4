"""Text reports under lasting names, replaced all at once.

Every run writes its reports to a folder of its own. A small file names the
current run, and replacing that file publishes all of its reports in one step.
So a reader finds either all reports of the old run or all of the new one, a
report that is no longer produced is gone, and what has been opened stays whole
while the next run is published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.sinks.text import write_lines_by_key

_CURRENT = "current"


def publish_reports(lines: DataFrame, root: str) -> None:
    """Make ``lines(report, line_no, text)`` the reports that readers of
    ``root`` find. Folders of earlier runs stay for those who still read them."""
    run = uuid.uuid4().hex
    write_lines_by_key(lines, "report", f"{root}/runs/{run}")
    _replace_file(lines.sparkSession, f"{root}/{_CURRENT}", run)


def _replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file aside and rename it over ``path``."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    aside, target = hadoop.Path(f"{path}-{uuid.uuid4().hex}"), hadoop.Path(path)
    out = aside.getFileSystem(conf).create(aside)
    out.write(bytearray(text.encode()))
    out.close()
    rename = hadoop.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(aside.toUri(), conf).rename(aside, target, options)


def read_reports(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """``report, line_no, text``: the lines of the published reports, or of one."""
    run = spark.read.text(f"{root}/{_CURRENT}").first()[0]
    files = spark.read.schema("value string, report string").text(f"{root}/runs/{run}", wholetext=True)
    if report is not None:
        files = files.where(F.col("report") == report)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return files.select("report", F.posexplode(lines).alias("line_no", "text")) \
        .select("report", (F.col("line_no") + 1).alias("line_no"), "text")

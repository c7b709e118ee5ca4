"""Rendering results as text lines and writing them.

Profiles render as two lines (header, values) in one of two layouts:

* semicolon: ``minimum;maximum;moyenne;médiane;premier quadrants;troisième
  quadrants;hist T1;...`` then ``min;max;mean;median;q1;q3;lower,count;...``
  (the median comes before the first quartile);
* comma: the same header fields joined by ``, `` (bucket labels by ``,``) and
  values joined by ``,`` with `` [lower,count]`` per bucket.

Doubles print as Java's ``Double.toString`` does; counts as integers.  Each
report is rendered from its own handful of bucket rows, so gathering a
report's buckets into one line is bounded by the bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.numbers import java_double_string

# Report header labels of the original programs, in output order.
HEADER_FIELDS = ("minimum", "maximum", "moyenne", "médiane", "premier quadrants", "troisième quadrants")
BUCKET_LABEL = "hist T"

SEMICOLON = "semicolon"
COMMA = "comma"


def _keys(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _render(dialect: str, nb: Column, buckets: Column) -> tuple[Column, Column]:
    """Header and value line for a profile row with ``nb`` buckets and the
    ordered array ``buckets`` of (lower, bucket_n) structs."""
    labels = F.transform(F.sequence(F.lit(1), nb), lambda i: F.concat(F.lit(BUCKET_LABEL), i.cast("string")))
    stats = [java_double_string(F.col(c)) for c in ("min", "max", "mean", "median", "q1", "q3")]
    if dialect == SEMICOLON:
        header = F.concat_ws(";", F.lit(";".join(HEADER_FIELDS)), F.array_join(labels, ";"))
        cells = F.transform(buckets, lambda b: F.concat(java_double_string(b["lower"]), F.lit(","),
                                                        b["bucket_n"].cast("string")))
        values = F.concat_ws(";", *stats, F.array_join(cells, ";"))
    elif dialect == COMMA:
        header = F.concat(F.lit(", ".join(HEADER_FIELDS)), F.lit(","), F.array_join(labels, ","))
        cells = F.transform(buckets, lambda b: F.concat(F.lit(" ["), java_double_string(b["lower"]), F.lit(","),
                                                        b["bucket_n"].cast("string"), F.lit("]")))
        values = F.concat(F.concat_ws(",", *stats), F.lit(","), F.array_join(cells, ","))
    else:
        raise ValueError(f"unknown report dialect {dialect!r}")
    return header, values


def distribution_lines_by_key(profile: DataFrame, by: Sequence[str] | str,
                              dialect: str = SEMICOLON) -> DataFrame:
    """``(by, line_no, text)``: two report lines per profiled group."""
    by = _keys(by)
    grouped = profile.groupBy(*by).agg(
        *[F.first(c).alias(c) for c in ("min", "max", "mean", "median", "q1", "q3")],
        F.array_sort(F.collect_list(F.struct("bucket", "lower", "bucket_n"))).alias("__b"),
    )
    header, values = _render(dialect, F.size("__b"), F.col("__b"))
    lines = grouped.select(*by, F.array(
        F.struct(F.lit(1).alias("line_no"), header.alias("text")),
        F.struct(F.lit(2).alias("line_no"), values.alias("text")),
    ).alias("__l"))
    return lines.select(*by, F.explode("__l").alias("l")).select(*by, "l.line_no", "l.text")


def distribution_lines(profile: DataFrame, dialect: str = SEMICOLON) -> DataFrame:
    """``(line_no, text)``: the two report lines of a single profile; none when empty."""
    return distribution_lines_by_key(profile.withColumn("__one", F.lit(1)), "__one", dialect).drop("__one")


def result_lines(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``(line_no, text)``: a header naming ``columns``, then one ``;``-joined
    line per row in ``order_by`` order.  Doubles print as Java does.

    Meant for bounded results (top-k lists, scalars): numbering the lines
    orders all rows in one partition.
    """
    fields = []
    for name in columns:
        dtype = dict(df.dtypes)[name]
        fields.append(java_double_string(F.col(name)) if dtype in ("double", "float") else F.col(name).cast("string"))
    from pyspark.sql import Window
    body = df.select(F.concat_ws(";", *[F.coalesce(f, F.lit("")) for f in fields]).alias("text"),
                     F.row_number().over(Window.orderBy(*order_by)).alias("__r"))
    header = df.sparkSession.createDataFrame([(1, ";".join(columns))], "line_no int, text string")
    return header.unionByName(body.select((F.col("__r") + 1).cast("int").alias("line_no"), "text"))


def time_range_lines(ranges: DataFrame) -> DataFrame:
    """``text``: ``start;end;patterns`` per range, integers in plain decimal."""
    return ranges.select(F.concat_ws(";", F.col("start_time").cast("string"), F.col("end_time").cast("string"),
                                     F.array_join("patterns", ",")).alias("text"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a small ``(line_no, text)`` result as one text file, in line order, overwriting."""
    lines.repartition(1).sortWithinPartitions("line_no").select("text") \
        .write.mode("overwrite").option("encoding", "UTF-8").text(path)


def write_lines_by_key(lines: DataFrame, key: str, path: str) -> None:
    """Write ``(key, line_no, text)`` as one text report per key (folder
    ``key=<value>``) in a single parallel job, overwriting earlier reports."""
    writer = lines.repartition(key).sortWithinPartitions(key, "line_no").select(key, "text") \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(key)
    # Planning a profile that was not saved first would take many minutes with them.
    conf, constraints = lines.sparkSession.conf, "spark.sql.constraintPropagation.enabled"
    before = conf.get(constraints, "true")
    conf.set(constraints, "false")
    try:
        writer.text(path)
    finally:
        conf.set(constraints, before)


def write_time_ranges(ranges: DataFrame, path: str) -> None:
    """Write ``start;end;patterns`` lines without header in parallel; fails if
    ``path`` exists."""
    time_range_lines(ranges).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table, overwriting; optionally clustered by
    ``sort_by`` within each file."""
    if sort_by:
        df = df.repartition(*sort_by).sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)

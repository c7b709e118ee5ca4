"""Column names and types of the phase model."""

from pyspark.sql import types as T

LIST = T.ArrayType(T.StringType())

# The nine fields of a delimited trace line, in file order.
TEXT_FIELDS = (
    ("start_time", T.LongType()),
    ("end_time", T.LongType()),
    ("duration", T.DoubleType()),
    ("patterns", LIST),
    ("npatterns", T.IntegerType()),
    ("jobs", LIST),
    ("njobs", T.IntegerType()),
    ("days", LIST),
    ("ndays", T.IntegerType()),
)

PHASE_TEXT_COLUMNS = tuple(name for name, _ in TEXT_FIELDS)

# The typed phase table as stored in Parquet.
PHASES = T.StructType(
    [T.StructField("trace_id", T.StringType())]
    + [T.StructField(n, t) for n, t in TEXT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

PHASE_COLUMNS = tuple(f.name for f in PHASES.fields)

# Phases parsed from delivered text: file and line number instead of trace id.
INGESTED_PHASES = T.StructType(
    [T.StructField("trace_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in TEXT_FIELDS]
)

TRACE_LINES = T.StructType(
    [
        T.StructField("trace_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

JOB_RECORDS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("nodes", T.IntegerType()),
        T.StructField("submit_time", T.TimestampType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("exit_code", T.IntegerType()),
    ]
)

ACCESS_PATTERNS = T.StructType(
    [
        T.StructField("pattern_id", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("size_class", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Columns of a flattened distribution profile: one row per bucket.
PROFILE_COLUMNS = (
    "n", "min", "max", "mean", "q1", "median", "q3", "bucket", "lower", "upper", "bucket_n",
)

"""Usage exports: one daily CSV per meter, landed in an account/meter folder tree.

``current_export_rows`` turns the landed rows into the rows that count: a
file is identified by ``(meter_id, source_file)``; when a file landed more
than once only its latest landing counts, and rows repeated exactly count
once.  Different names are different files even when they hold the same day,
so second downloads stay and are reported later as duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltspan.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA

# The header every export file carries.
EXPORT_HEADER = ["date", "usage"]

# One record of a CSV file: a quoted field may hold line breaks.
CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|")++'


def check_export_layout(raw: DataFrame) -> DataFrame:
    """Fail fast when the rows do not carry the export's ``date`` and ``usage`` text."""
    missing = [c for c in EXPORT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"export rows lack columns {missing}; expected header {EXPORT_HEADER}")
    return raw


def current_export_rows(raw: DataFrame) -> DataFrame:
    """Each file once, at its latest landing, with exact repeats removed.

    One shuffle, hashed on ``(meter_id, source_file)``: a file holds about a
    day of rows, so no key can be hot whatever the account or meter.  One
    window, ordered by ``(row_no, landed_at desc)`` within the file, finds
    the file's latest landing and the first copy of each row; the sort it
    needs is also the order the time placement relies on later.
    """
    check_export_layout(raw)
    in_file = (Window.partitionBy("meter_id", "source_file")
               .orderBy("row_no", F.col("landed_at").desc()))
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous_row = F.lag("row_no").over(in_file)
    first_copy = previous_row.isNull() | (previous_row != F.col("row_no"))
    # A row without a meter belongs to no file.  Stating that here gives every
    # branch of a plan the same pushed-down scan filter (joins on meter_id
    # would infer it for some branches only), so their shuffles are shared.
    return (raw.select(*EXPORT_COLUMNS).where(F.col("meter_id").isNotNull())
            .withColumn("_latest", F.max("landed_at").over(whole_file))
            .withColumn("_first", first_copy)
            .where((F.col("landed_at") == F.col("_latest")) & F.col("_first"))
            .drop("_latest", "_first"))


def append_exports(*batches: DataFrame) -> DataFrame:
    """Union export batches by column name.

    Repeated rows are kept, columns a batch lacks are null, and the result
    has the export columns in their usual order.
    """
    if not batches:
        raise ValueError("append_exports needs at least one batch")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    for field in EXPORT_SCHEMA.fields:
        if field.name not in union.columns:
            union = union.withColumn(field.name, F.lit(None).cast(field.dataType))
    return union.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in EXPORT_SCHEMA.fields])


def rows_of_whole_files(files: DataFrame) -> DataFrame:
    """Export rows from whole CSV files: ``value`` (file text), ``_path`` and ``landed_at``.

    ``row_no`` is the record's position in its file (1 for the first data
    row; blank lines are no records), so it never depends on how files are
    split into tasks.  The header must be ``date,usage``; any other layout
    fails the job.  Account and meter come from the
    ``account_id=<a>/meter_id=<m>/`` folders of the path.
    """
    path = F.url_decode(F.col("_path"))
    folder = r"account_id=([^/]+)/meter_id=(\d+)/([^/]+)\z"
    lines = F.regexp_extract_all("value", F.lit(CSV_RECORD), F.lit(0))
    header = F.get(lines, F.lit(0))
    checked = files.select(
        F.regexp_extract(path, folder, 1).try_cast("bigint").alias("account_id"),
        F.regexp_extract(path, folder, 2).try_cast("bigint").alias("meter_id"),
        F.regexp_extract(path, folder, 3).alias("source_file"),
        "landed_at",
        F.when(F.regexp_replace(header, r"^\x{FEFF}", "") == F.lit(",".join(EXPORT_HEADER)), lines)
        .otherwise(F.raise_error(F.concat(F.lit("unexpected export header in "), path)))
        .alias("lines"))
    rows = checked.select("account_id", "meter_id", "source_file", "landed_at",
                          F.posexplode("lines").alias("row_no", "line")).where("row_no > 0")
    parsed = rows.withColumn("_csv", F.from_csv(
        "line", "date STRING, usage STRING", {"escape": '"', "multiLine": "true"}))
    return parsed.select("account_id", "meter_id", "source_file", "row_no",
                         F.col("_csv.date").alias("date"), F.col("_csv.usage").alias("usage"),
                         "landed_at")


def read_export_folder(spark: SparkSession, root: str, names: str = "*.csv") -> DataFrame:
    """Read export CSVs laid out as ``account_id=<a>/meter_id=<m>/<name>``, for names like ``names``.

    Each file is read whole (see :func:`rows_of_whole_files`); ``landed_at``
    is the file's modification time.  Spark plans a task for every few files, however
    small they are; these are put together into as many tasks as a shuffle has.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(root, wholetext=True, pathGlobFilter=names).coalesce(tasks)
             .select("value",
                     F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))
    return rows_of_whole_files(files)

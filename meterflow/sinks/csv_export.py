"""Lossless CSV export of wide interval rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.schedule import Schedule
from meterflow.sinks.filesystem import publishing

# RFC 4180 quoting. Whitespace around a code is significant, and nulls are written as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def export_csv(intervals: DataFrame, root: str, schedule: Schedule) -> str:
    """Export a run's intervals to ``<root>/<cutoff>/<floored run time>`` and return that path."""
    path = f"{root}/{schedule.cutoff:%Y%m%d%H%M}/{schedule.tick:%Y%m%d%H%M}"
    # Cast measures to strings, or the CSV writer uses scientific notation for small decimals.
    select_exprs = [
        f"try_cast({name} AS STRING) AS {name}" if name in schemas.MEASURES else name
        for name in schemas.INTERVALS.names
    ]
    writer = intervals.selectExpr(*select_exprs).write
    with publishing(intervals.sparkSession, path) as staging_path:
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            staging_path
        )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, adding the cutoff and run time labels from its directory path."""
    path_parts = F.split("_metadata.file_path", "/")
    reader = spark.read.schema(schemas.INTERVALS)
    return (
        reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
        .select(
            "*",
            F.element_at(path_parts, -3).alias("folder_label"),
            F.element_at(path_parts, -2).alias("file_label"),
        )
    )

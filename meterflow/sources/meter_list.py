"""Read, write and parse meter lists: text files with one meter id per line and no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import parse_meter_id, strip_line
from meterflow.sinks.filesystem import publishing


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a meter list, splitting only on line feeds so a stray carriage return can't split an id."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``lines`` as text files to the directory ``path``."""
    with publishing(lines.sparkSession, path) as staging_path:
        lines.write.text(staging_path)


def round_trip_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write a meter list and read it back unchanged.

    Lines are written with a leading space, or the reader would strip a byte-order mark from the
    first line.
    """
    write_lines(lines.selectExpr("' ' || line"), path)
    return read_lines(lines.sparkSession, path).selectExpr(
        "regexp_replace(line, '^ ', '') AS line"
    )


def parse_meter_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct valid meter ids, each with the number of lines it appears on."""
    return (
        lines.select(parse_meter_id("line").alias("meter_id"))
        .filter("meter_id IS NOT NULL")
        .groupBy("meter_id")
        .agg(F.count("*").alias("n_lines"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that are neither blank nor a single valid meter id."""
    return lines.filter(parse_meter_id("line").isNull() & (strip_line("line") != ""))

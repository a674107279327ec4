"""Continuous ingest of delivered CSV lines into prepared records.

Lines are read as a stream of the line table's files and parsed by the same
stateless projection as the batch job, so the records are identical whatever
the batch boundaries. Two file-sink queries share the parse: one appends
prepared records, the other quarantined lines. Each has its own checkpoint;
the file sink commits a batch's files and its offsets together, so a restart
resumes after the last committed batch and neither skips nor repeats a line.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from voltmart.schemas import RAW_CSV_LINE
from voltmart.session import output_dir
from voltmart.sources.delivered_csv import classify_lines, prepared_records, quarantined_lines
from voltmart.sources.tables import stream_table


def start_csv_ingest(lines: DataFrame, sink_root: str, available_now: bool = True):
    """Start the record and quarantine streams over a stream of lines; returns the two queries."""
    classified = classify_lines(lines)
    queries = []
    for name, frame in (("records", prepared_records(classified)), ("quarantine", quarantined_lines(classified))):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", posixpath.join(sink_root, name))
            .option("checkpointLocation", posixpath.join(sink_root, "_checkpoints", name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def run_csv_ingest(spark: SparkSession, lines: DataFrame, sink_root: str) -> DataFrame:
    """Run the ingest over everything available and return all prepared records so far."""
    for q in start_csv_ingest(lines, sink_root):
        q.awaitTermination()
    return spark.read.parquet(posixpath.join(sink_root, "records"))


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest over the delivered line table of ``data_dir``."""
    lines = stream_table(spark, data_dir, "raw_csv_lines", RAW_CSV_LINE)
    return run_csv_ingest(spark, lines, output_dir(spark, "streams/csv_deliveries", data_dir))

"""Stored tables: failed writes, changed inputs, folders of part files."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators.components import connected_components
from voltmart.plans import queries
from voltmart.sources.store import open_table, replace_table
from voltmart.sources.tables import read_changes, read_registrations


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_failed_write_leaves_the_table(spark):
    path = scratch("t")
    replace_table(spark.range(5), path)
    fails = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(fails, path)
    assert open_table(spark, path).count() == 5
    replace_table(spark.range(7), path)
    assert open_table(spark, path).count() == 7


def test_results_follow_changed_inputs(spark):
    folder = scratch("data")
    raw = read_registrations(spark, data_dir("sf0.001"))
    raw.write.parquet(f"{folder}/ev_registrations.parquet")
    total = lambda: queries.registrations_by_make(spark, folder).agg(F.sum("Registrations")).first()[0]
    before = total()
    raw.write.mode("append").parquet(f"{folder}/ev_registrations.parquet")
    assert total() == 2 * before


def test_streams_read_a_folder_of_parts(spark):
    folder = scratch("data")
    feed = read_changes(spark, data_dir("sf0.001"))
    feed.repartition(3).write.parquet(f"{folder}/registration_changes.parquet")
    assert queries.dedup_change_feed(spark, folder).count() == feed.select("change_id").distinct().count()


def test_long_shuffled_chain_is_one_component(spark):
    nodes = random.Random(6).sample(range(10_000), 2_000)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(20_001, 20_002), (5, None)], "a long, b long")
    found = connected_components(chain, "a", "b").groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} >= {(20_001, 1)}
    assert len(found) == 2

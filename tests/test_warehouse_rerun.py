"""Full refresh is repeatable: same rows and keys on a rerun; stored builds are reused."""

from __future__ import annotations

import posixpath

from tests.conftest import data_dir
from voltmart.plans import warehouse as W
from voltmart.schemas import WAREHOUSE_KEYS


def snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.tables[name].collect()) for name, _ in WAREHOUSE_KEYS}


def test_rerun_gives_same_tables_and_keys(spark):
    d = data_dir("sf0.001")
    first = snapshot(W.warehouse_for(spark, d, rebuild=True))
    second = W.warehouse_for(spark, d, rebuild=True)
    assert snapshot(second) == first
    assert second.rows["factEVRegistration"] == second.clean.filter("PostalCode IS NOT NULL").count()
    assert (second.rows["dimEVType"], second.rows["dimCAFV"]) == (2, 3)


def test_stored_build_is_reused_only_for_same_inputs(spark):
    d = data_dir("sf0.001")
    wh = W.warehouse_for(spark, d, rebuild=True)
    base = posixpath.dirname(wh.root)
    signature = W.input_signature(spark, d)
    reused = W.stored_warehouse(spark, base, signature)
    assert reused is not None and reused.rows == wh.rows and reused.root == wh.root
    changed = [[table, files, digest + "1"] for table, files, digest in signature]
    assert W.stored_warehouse(spark, base, changed) is None


def test_tables_handed_out_survive_a_rebuild(spark):
    d = data_dir("sf0.001")
    clean = W.warehouse_for(spark, d).clean
    before = clean.count()
    W.warehouse_for(spark, d, rebuild=True)
    assert clean.count() == before


def test_signature_follows_the_files(spark, tmp_path):
    folder = tmp_path / "ev_registrations.parquet"
    spark.range(100).repartition(5).write.parquet(str(folder))
    before = W.input_signature(spark, str(tmp_path))
    assert before == W.input_signature(spark, str(tmp_path)) and before[0][:2] == ["ev_registrations", 5]
    spark.range(1).write.mode("append").parquet(str(folder))
    assert W.input_signature(spark, str(tmp_path)) != before
    assert W.input_signature(spark, str(tmp_path), ("absent",)) == []

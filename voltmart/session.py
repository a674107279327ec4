"""Where jobs keep the tables and stream checkpoints they write.

Written tables and stream checkpoints live in a shared folder that every
executor can reach. Set ``voltmart.warehouse.dir`` to choose it; otherwise the
cluster's ``spark.checkpoint.dir`` is used, and failing that Spark's own
``spark.sql.warehouse.dir``. The library never picks a machine-local
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "voltmart.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Root folder for written tables: the warehouse setting, else the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir")
            if base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(f"Set spark.checkpoint.dir or {WAREHOUSE_CONF} to a shared folder; {base} is local")
        root = posixpath.join(base.rstrip("/"), "voltmart")
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """Short stable tag naming the input folder, so outputs of two inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_dir(spark: SparkSession, kind: str, source_dir: str) -> str:
    """Folder for one kind of output built from one input folder."""
    return posixpath.join(shared_root(spark), kind, input_tag(source_dir))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the cluster's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or posixpath.join(
            shared_root(spark), "_checkpoints"
        )
        sc.setCheckpointDir(ckpt)

"""Surrogate keys 1..n without a global sort.

A warehouse key must be unique, dense (1..n) and the same on every rerun. A
single ``row_number()`` over the whole table would send every row through one
task, so rows are numbered in blocks instead:

1. each row belongs to a block given by ``block_cols`` (a hash bucket of the
   natural key, or a slice of source positions), and each block to a
   super-block given by ``super_cols`` (a coarser slice);
2. rows are numbered within their block, ordered by ``order_cols`` (one
   shuffle; no block is larger than its bound, so no task is);
3. block sizes are prefix-summed within their super-block, and super-block
   sizes across the table: two windows, each over a bounded number of small
   rows (blocks per super-block, super-blocks per table);
4. key = super-block offset + block offset + number within the block.

The key depends only on the data and the chosen order, never on how the input
happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.session import ensure_checkpoint_dir

# Hash blocks for dimension keys: super-blocks, and blocks within each.
DIMENSION_SUPERS = 64  # the low 6 bits of the hash
DIMENSION_BLOCKS = 1024
BLOCK_ROWS_LOG2 = 14
BLOCKS_PER_SUPER_LOG2 = 14


def _prefix_before(df: DataFrame, partition: Sequence[str], order: Sequence[str], size: str, name: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(size).over(w), F.lit(0)))


def assign_surrogate_key(
    df: DataFrame,
    name: str,
    block_cols: Sequence[Column],
    order_cols: Sequence[Column | str],
    key_type: str = "long",
    super_cols: Sequence[Column] = (),
) -> DataFrame:
    """Add column ``name`` numbering the rows 1..n in (super, block, order) order."""
    block_names = [f"_block{i}" for i in range(len(block_cols))]
    super_names = [f"_super{i}" for i in range(len(super_cols))]
    blocked = df.withColumns(
        {**{s: c for s, c in zip(super_names, super_cols)}, **{b: c for b, c in zip(block_names, block_cols)}}
    )
    keys = super_names + block_names

    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = blocked.withColumn("_in_block", F.row_number().over(within))
    # Block sizes come from the numbered rows themselves: same shuffle, no second pass over the input.
    counts = numbered.groupBy(*keys).agg(F.max("_in_block").cast("long").alias("_block_rows"))
    offsets = _prefix_before(counts, super_names, block_names, "_block_rows", "_block_offset")
    if super_names:
        supers = counts.groupBy(*super_names).agg(F.sum("_block_rows").alias("_super_rows"))
        supers = _prefix_before(supers, [], super_names, "_super_rows", "_super_offset")
        offsets = offsets.join(supers.select(*super_names, "_super_offset"), super_names)
    else:
        offsets = offsets.withColumn("_super_offset", F.lit(0))
    offsets = offsets.select(*keys, (F.col("_super_offset") + F.col("_block_offset")).alias("_offset"))

    keyed = numbered.join(offsets, keys, "inner").withColumn(
        name, (F.col("_offset") + F.col("_in_block")).cast(key_type)
    )
    return keyed.drop(*keys, "_offset", "_in_block")


def key_distinct_rows(df: DataFrame, name: str, natural_key: Sequence[str], key_type: str = "int") -> DataFrame:
    """Key rows that are distinct on ``natural_key`` (a dimension), put first.

    Rows are spread over hash blocks of the natural key (64 super-blocks of
    1,024 blocks, so even a dimension of a billion members has about 15,000
    per block) and numbered by the key, nulls first, within each block.
    Only non-empty blocks take part, so a small dimension costs no more.
    """
    h = F.xxhash64(*[F.col(c) for c in natural_key])
    sup = F.pmod(h, F.lit(DIMENSION_SUPERS))
    block = F.pmod(F.shiftright(h, 6), F.lit(DIMENSION_BLOCKS))
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    keyed = assign_surrogate_key(df, name, [block], order, key_type, super_cols=[sup])
    return keyed.select(name, *[c for c in df.columns])


def _slices(position: Column) -> tuple[Column, Column]:
    block = F.shiftright(position, BLOCK_ROWS_LOG2)
    return block, F.shiftright(block, BLOCKS_PER_SUPER_LOG2)


def key_by_position(
    df: DataFrame, name: str, file_col: str, row_col: str, key_type: str = "long"
) -> DataFrame:
    """Key rows in source order: by file, then row position within the file."""
    block, sup = _slices(F.col(row_col))
    return assign_surrogate_key(df, name, [block], [F.col(row_col)], key_type, super_cols=[F.col(file_col), sup])


def key_by_sequence(df: DataFrame, name: str, seq_col: str, key_type: str = "long") -> DataFrame:
    """Renumber rows 1..n in the order of a unique numeric column (gaps closed)."""
    block, sup = _slices(F.col(seq_col))
    return assign_surrogate_key(df, name, [block], [F.col(seq_col)], key_type, super_cols=[sup])


def key_stored_rows(
    stored: DataFrame, name: str, run_cols: Sequence[str], row_col: str, within: Sequence[str] = (), key_type: str = "long"
) -> DataFrame:
    """Key the rows of a stored Parquet table by ``within``, then ``row_col``, without shuffling them.

    Tasks that only filter and look up keep the order they read in, so a stored
    file holds a few runs of rows, each in order and told apart by ``run_cols``.
    A row's key is the number of rows in earlier runs plus its place in its own;
    only one row for each run is sorted. Runs that were torn apart or that
    overlap show that rows were shuffled: these are numbered in blocks instead.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    run = ["_file", *run_cols]
    bounds = {"_first": F.min(row_col), "_last": F.max(row_col), "_start": F.min("_place"), "_end": F.max("_place"), "_rows": F.count(F.lit(1))}
    runs = placed.groupBy(*run).agg(*[c.alias(n) for n, c in bounds.items()])
    runs = runs.withColumn("_passed", F.lag("_last").over(Window.partitionBy(*within).orderBy("_first")))
    runs = _prefix_before(runs, [], [*within, "_first"], "_rows", "_offset").checkpoint()
    if not runs.where("_passed >= _first OR _end - _start + 1 != _rows").isEmpty():
        block, sup = _slices(F.col(row_col))
        return assign_surrogate_key(stored, name, [block], [F.col(row_col)], key_type, super_cols=[*[F.col(c) for c in within], sup])
    key = F.col("_offset") + F.col("_place") - F.col("_start") + 1
    keyed = placed.join(F.broadcast(runs.select(*run, "_start", "_offset")), run)
    return keyed.select(*stored.columns, key.cast(key_type).alias(name))

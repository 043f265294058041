"""Partition candidate groups of any size into cells small enough for one task to compare.

A *member* is a row with ``group``, an orderable ``item`` and ``weight``, its fraction of a cell's
capacity. An *assignment* places a member in a ``cell`` of its group, as a ``probe``, a ``target``
or both. A task compares the probes of a cell with its targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from adrank.llm.frames import join_aggregate

CELL = ("group", "cell")
CELL_MEMBERS = 256
CELL_BYTES = 16 << 20


def compute_member_weight(size_in_bytes: Column, cell_members: int) -> Column:
    """Return a weight that limits cells to roughly ``cell_members`` members and ``CELL_BYTES``.

    The weight is a decimal so that sums are deterministic across task retries.
    """
    fraction = greatest(size_in_bytes / CELL_BYTES, lit(1 / cell_members))
    return least(fraction, lit(0.5)).cast("decimal(8,7)").alias("weight")


def assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one cell, and replicate each group's minimum item to all of its cells.

    This is linear in group size and resolves most of a group of near-duplicates. If ``blocks``
    exceeds 1, some pairs are not compared, so an ``in_tiles`` pass must follow.
    """
    groups = members.groupBy("group").agg(
        _required_cell_count(col("weight")).alias("blocks"),
        F.min("item").alias("leader"),
    )
    all_cells = sequence(lit(0).cast("long"), col("blocks") - 1)
    is_leader = col("item") == col("leader")
    cells = when(is_leader, all_cells).otherwise(array(_hash_bucket("blocks")))
    roles = {"probe": lit(True), "target": lit(True)}
    assignments = join_aggregate(members, groups, "group").withColumn(
        "cell", explode(cells)
    )
    return assignments.withColumns(roles).drop("leader")


def get_split_group_members(assignments: DataFrame) -> DataFrame:
    """Return the members of groups that ``assign_blocks`` split across multiple cells."""
    is_primary_assignment = (col("blocks") > 1) & (
        col("cell") == _hash_bucket("blocks")
    )
    return assignments.filter(is_primary_assignment).drop(
        "blocks", "cell", "probe", "target"
    )


def in_tiles(members: DataFrame, is_open: Column) -> DataFrame:
    """Assign cells so that each ``is_open`` member probes every member of its group exactly once."""
    members = members.withColumn("open", is_open)
    grids = members.groupBy("group").agg(
        _required_cell_count(when(col("open"), col("weight"))).alias("rows"),
        _required_cell_count(col("weight")).alias("columns"),
    )
    num_rows = col("rows")
    num_columns = col("columns")
    cell = col("cell")
    row = _hash_bucket("rows")
    column = _hash_bucket("columns")
    column_cells = sequence(column, column + (num_rows - 1) * num_columns, num_columns)
    row_cells = sequence(row * num_columns, (row + 1) * num_columns - 1)
    cells = when(col("open"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return (
        join_aggregate(members, grids.filter(num_rows > 0), "group")
        .withColumn("cell", explode(cells))
        .withColumn(
            "probe", col("open") & (cell - cell % num_columns == row * num_columns)
        )
        .withColumn("target", cell % num_columns == column)
        .drop("open", "rows", "columns")
    )


def _required_cell_count(weight: Column) -> Column:
    return ceil(F.sum(weight)).cast("long")


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64("group", "item"), col(count))

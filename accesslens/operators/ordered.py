"""Order-dependent scans that stay parallel when one key holds most of the rows.

A plain window ``PARTITION BY key ORDER BY pos`` sends every row of a key to
one task. Here a key's rows are cut into blocks of consecutive positions:
each block is scanned on its own, a one-row-per-block summary carries what
earlier blocks saw, and a join on (key, block) combines the two. A task then
holds at most one block, and the summary grows with the number of blocks,
not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.lineage import materialize

DEFAULT_BLOCK = 100_000


def _block(position: Column, block_size: int) -> Column:
    return F.floor(position / F.lit(block_size)).cast("long")


def latest_before(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    output: str = "ahead",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``output``: the largest ``value`` among rows of the same keys at a smaller position.

    NULL values are ignored, and the first row of a key gets NULL. Positions
    are integers, unique within a key (line numbers, topic offsets). The
    input is read by both the block scan and the summary, so it is
    materialized first; pass only the columns needed.
    """
    keys = list(keys)
    blocked = materialize(rows.withColumn("_block", _block(F.col(position), block_size)))
    in_block = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = blocked.withColumn("_in_block", F.max(value).over(in_block))

    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = (
        blocked.groupBy(*keys, "_block")
        .agg(F.max(value).alias("_block_max"))
        .withColumn("_before_block", F.max("_block_max").over(earlier_blocks))
        .drop("_block_max")
    )
    joined = scanned.join(summary, [*keys, "_block"], "left")
    return joined.withColumn(output, F.greatest("_in_block", "_before_block")).drop(
        "_block", "_in_block", "_before_block"
    )

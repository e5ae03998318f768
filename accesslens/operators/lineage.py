"""Computing a branching intermediate result once.

When a plan uses one intermediate result in several branches (a self-join
of per-block summaries, say), Spark recomputes it per branch unless the
branches stay identical. ``materialize`` writes it once as a Parquet table in
the shared folder: later branches read only the stored columns they need, and
a lost executor never forces a rescan of the raw input. Use it only on
pre-aggregated or narrow projections, never on raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from accesslens.sources.stores import scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed now, stored under ``spark.checkpoint.dir`` and read back."""
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

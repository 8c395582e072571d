"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side shipped whole to every executor: at most this many rows and about
# this many bytes of row content (measured as the JSON text of the rows).
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it under both bounds.

    The check is one aggregate: every task sends a count and a size, no rows. It
    runs the plan of ``df``, so a costly one should be a written table by now.
    Beyond either bound the DataFrame is returned unchanged, so the planner falls
    back to a shuffled join (with adaptive skew splitting).
    """
    rows, size = df.agg(
        F.count(F.lit(1)),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df

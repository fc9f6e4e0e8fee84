"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dictionary side is broadcast only when it has at most this many rows.
# The lemma table, lexicon and stop list are fixed-size dictionaries; the
# check keeps a misconfigured (say, corpus-sized) dictionary from being
# shipped to every executor.  Beyond it Spark shuffles both sides instead.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    bound: DataFrame | None = None,
    per_row: int = 1,
) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unhinted.

    The bound is checked with a count that stops after ``max_rows + 1`` rows,
    so a large side costs no more than reading that many rows.  When ``df``
    is derived from a raw table ``bound`` with at most ``per_row`` rows per
    row of it (a weight table built from the lemma table, say), the raw
    table is counted first: a cheap scan, and no second evaluation of the
    derived plan.  Only when that bound is too large is ``df`` counted itself.
    """
    if bound is not None and bound.limit(max_rows // per_row + 1).count() <= max_rows // per_row:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that persist state or cut lineage write below it.  The setting is
    read from the session; a folder set with ``setCheckpointDir`` also
    counts.  When neither exists and Spark runs in local mode, a private
    temporary folder is registered as the context's checkpoint folder; on a
    cluster the setting is required, because a machine-local folder is not
    shared.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexiscore-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lexiscore/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))

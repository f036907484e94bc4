"""Session-level helpers: shared folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in rows and in bytes, that is copied to every executor.  Country and
# product lookups hold a few thousand rows; anything beyond this bound is
# joined by a shuffle instead.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20

OUTPUT_ROOT_CONF = "spark.tradeflows.outputRoot"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be configured.  Only a local-mode session with no
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tradeflows-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Folder under which the named jobs place their outputs.

    ``spark.tradeflows.outputRoot`` when set, else a folder inside the shared
    checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = shared_dir(spark).rstrip("/") + "/tradeflows-output"
    return root.rstrip("/")


def under(root: str, path: str) -> str:
    """``path`` placed below ``root`` (a leading '/' of ``path`` is dropped)."""
    return root.rstrip("/") + "/" + path.lstrip("/")


def _stored_bytes(field: T.StructField):
    """Bytes of a column's value in a row, as far as they vary with the data."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    return F.lit(8)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and bytes are within bounds.

    Both are counted first, each time, so a lookup that grows past a bound falls
    back to a shuffle join chosen by the planner (and split by AQE when skewed).
    """
    size = sum((_stored_bytes(field) for field in df.schema.fields), F.lit(0))
    rows, stored = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= limit and stored <= BROADCAST_BYTE_LIMIT else df


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    For large intermediate results read by several later passes, such as the
    raw rows parsed out of CSV files: the columnar copy is written once, later
    passes scan only the columns they need, and a lost executor does not
    send the job back to the source files.
    """
    import uuid
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/tradeflows-staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and read it back.

    Used for per-file verdicts and per-stratum sampling plans: tables bounded
    by the number of files or strata that several later steps read.  The
    write cuts their lineage, so a lost executor does not recompute the scan
    that produced them.
    """
    shared_dir(df.sparkSession)
    # Kept in memory while the checkpoint is written, so the result is
    # computed once rather than once for the action and once for the write.
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tablelens.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one the session already uses, else the one that
    ``spark.checkpoint.dir`` names. Without either, a local session gets a fresh temporary
    folder, once per process; on a cluster that is an error, since executors share no local folder.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        import tempfile

        current = _LOCAL_FALLBACK.setdefault("dir", tempfile.mkdtemp(prefix="tablelens-ckpt-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write: cleaned tables, run history,
    exports and stream state. ``spark.tablelens.warehouse`` if set, else a folder
    inside the shared checkpoint folder."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_dir(spark)}/tablelens-warehouse"


def new_run_code() -> tuple[str, str]:
    """A new run id (UUID) and its short code of 6 upper-case hex digits."""
    run_id = str(uuid.uuid4())
    return run_id, uuid.uuid4().hex[:6].upper()


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise a frame to the shared checkpoint folder (reliable, survives
    lost executors) and continue from the written copy."""
    spark = spark or df.sparkSession
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def write_and_reread(df, spark: SparkSession | None = None):
    """Write a frame as Parquet under the shared checkpoint folder and
    continue from the written table: a reliable lineage cut (survives lost
    executors) whose later scans read only the columns they need. The table
    goes when the session's process ends."""
    spark = spark or df.sparkSession
    path = f"{checkpoint_dir(spark)}/tablelens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(folder)
    return spark.read.parquet(path)


def ship_python_code() -> None:
    """Send this package's functions to Python workers by value, so tasks
    that run Python (file decoding, forest fitting) work on executors where
    the package is not installed."""
    import tablelens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tablelens)

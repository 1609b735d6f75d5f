"""Session helpers: the UTC convention and where scratch output goes."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "brewflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Times in the feeds are zoneless wall times, so the session runs in UTC.
    AQE stays on so the small aggregation outputs coalesce and skewed
    shuffle partitions are split at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Only the data sources and per-batch Python steps run package code on
    executors.  Deployments usually pass the package with ``--py-files``;
    otherwise it is zipped once per application and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    # Data source objects are planned by Python processes that may start
    # without the package on their path; pickling the package's classes and
    # functions by value makes them self-contained.
    import brewflow
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(brewflow)
    here = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(here)
    fd, path = tempfile.mkstemp(prefix="brewflow-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(here):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def use_utc(spark: SparkSession) -> None:
    """Read and write zoneless times as UTC wall time, and of a JSON field that
    is sent twice, take the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and spill tables.

    ``spark.checkpoint.dir`` is read from the session.  Only a local-mode
    session without one gets a fresh temporary folder, so tests work; on a
    cluster the setting is required because a machine-local folder would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="brewflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/brewflow/{name}-{uuid.uuid4().hex[:12]}"

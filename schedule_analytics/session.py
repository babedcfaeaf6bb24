"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE coalesces small shuffles and splits
# skewed join partitions at run time; the session time zone pins timestamp
# arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """Folder the cluster shares for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` wins. Only a local session may do without it and
    uses its warehouse folder; on a cluster that could be a folder of a single
    machine, so there it is an error. The checkpoint folder of the context is set
    from it when missing so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/_schedule_analytics"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a query's shuffle files are removed as soon as its result is written.

    Otherwise a job of many steps would keep those of all its steps on disk.
    """
    return _conf(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss), without the shuffle files behind it."""
    shared_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def store_by(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``cut_lineage`` with the rows dealt out by ``key``, which later groupings by it find in place.

    Tables stored with the same number of parts are then joined or grouped together without a shuffle. Spark
    remembers where the rows are only if the plan is not adapted while it runs.
    """
    with _conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return cut_lineage(df.repartition(parts, key))


def remove_stored(df: DataFrame) -> None:
    """Remove the files of a table made by ``cut_lineage`` that nothing reads again.

    Spark's cleaner removes them only some time after the last reference is gone, if it is told to at all.
    """
    file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        sc = df.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED_TO: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python on executors (page parsing, the PCA passes)
    call this once per session; the package is zipped on the driver and
    distributed with ``addPyFile``, as ``--py-files`` would.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    import schedule_analytics

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED_TO:
        return
    pkg_dir = Path(schedule_analytics.__file__).resolve().parent
    fd, path = tempfile.mkstemp(prefix="schedule_analytics-", suffix=".zip")
    with open(fd, "wb") as handle, zipfile.ZipFile(handle, "w") as archive:
        for file in sorted(pkg_dir.rglob("*")):
            if file.is_file() and file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(pkg_dir.parent).as_posix())
    sc.addPyFile(path)
    _SHIPPED_TO.add(key)

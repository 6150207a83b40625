"""Session settings and shared storage locations.

The jobs never create a session themselves; callers pass one in.  ``tune``
switches on the adaptive execution features the jobs are designed around
(coalescing small shuffle partitions, splitting skewed join partitions) when
the session has not chosen otherwise.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on; applied only where the session has no
# explicit value, so a cluster's own configuration always wins.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python inside tasks (archive expansion, CSV member parsing)
    reference functions of this package; the package is zipped once per
    application and distributed with ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="claimspark-pkg-"), "claimspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def tune(spark: SparkSession) -> SparkSession:
    conf = spark.conf
    for key, value in ADAPTIVE_DEFAULTS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for materialised intermediate results and job state.

    Read from the session's ``spark.checkpoint.dir`` (a folder every executor
    can reach).  A session without one uses a folder beside its tables, in the
    warehouse, which executors have to reach in any case.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from the stored copy.

    Cuts the lineage, so later stages (and recovery from a lost executor)
    start from the stored rows instead of recomputing the whole history.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Like :func:`materialize`, but columnar and compressed, and later plans make
    no assumption about how the rows are partitioned.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

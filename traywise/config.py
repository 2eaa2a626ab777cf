"""Session settings and the shared work folder.

Jobs that write (tables, models, stream progress) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
storage every executor can reach. Only a local-mode session without the
setting gets a fresh temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "traywise", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    On a cluster, size ``shuffle_partitions`` so one partition holds roughly
    128-256 MB of shuffled data; AQE coalesces the small ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a new temporary folder
    is created and registered; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="traywise-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the checkpoint folder, unique per call when ``fresh``."""
    segments = [checkpoint_root(spark), "traywise", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex)
    path = "/".join(s.strip("/") if i else s for i, s in enumerate(segments))
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a package importable by the Python workers of a local application.

    Only jobs that run Python inside tasks (the workbook decoder) need this.
    In local mode the package folder is zipped on the driver and added with
    ``addPyFile`` once per application. On a cluster nothing is done here:
    install the package on the executors or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    name = module.__name__.split(".")[0]
    key = (sc.applicationId, name)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__import__(name).__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="traywise-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


_PERSISTED = threading.local()
"""What each thread persisted. Jobs and stream batches that run at the same time have threads of their own."""


def persist(df, level=None):
    """Persist a DataFrame that several branches of one job read, and remember it.

    :func:`release_persisted` drops what the same thread persisted this way; jobs call it
    when they start, so a long-lived session does not accumulate cached
    blocks. Releasing never changes results: unpersisted data is recomputed
    from its lineage when read again.
    """
    from pyspark import StorageLevel

    _PERSISTED.__dict__.setdefault("frames", []).append(df)
    return df.persist(level or StorageLevel.MEMORY_AND_DISK)


def release_persisted() -> None:
    """Unpersist every DataFrame that this thread persisted with :func:`persist` so far."""
    frames = _PERSISTED.__dict__.get("frames", [])
    while frames:
        frames.pop().unpersist()

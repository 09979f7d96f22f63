"""Session helpers: a tuned SparkSession and the shared work folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "riskpanel", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE is on so that small aggregated sides become broadcast joins at run time and
    skewed shuffle partitions are split; the session time zone is UTC because load
    timestamps are UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a local
    session without the setting gets a fresh private folder of its own, which the
    SparkContext then keeps as its checkpoint folder so later calls agree.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a shared folder reachable by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="riskpanel-work-"))
    return context.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, never-used output folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


SHIPPED_CONF = "riskpanel.pyfiles.shipped"
_SHIPPING = threading.Lock()  # models are fitted from several threads


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks (as ``--py-files`` would).

    Needed before ``mapInPandas`` jobs whose functions live in this package. The archive is
    written once per session to a new folder under the work folder; when that folder is not
    on a local file system, the package is expected to be shipped with ``--py-files``.
    """
    with _SHIPPING:
        _ship(spark)


def _ship(spark: SparkSession) -> None:
    import shutil

    if spark.conf.get(SHIPPED_CONF, "false") == "true":
        return
    folder = work_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local, f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "riskpanel"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="riskpanel")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_CONF, "true")

"""Where jobs put the tables they write.

Jobs that write (layer rebuilds, ingest, streams, quarantine) put their output
under the shared folder named by the session's ``spark.checkpoint.dir``, the
same folder that ``DataFrame.checkpoint()`` uses to cut lineage. On a cluster
that folder must be on shared storage, so it is read from the session and
never invented there. Only a local session without the setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="flightlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def complete_batches(spark: SparkSession, folder: str) -> int:
    """How many ``batch=`` folders of ``folder`` were written to their end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    return len(done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or [])

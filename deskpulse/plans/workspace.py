"""Where jobs keep their outputs, model folders and streaming checkpoints.

Everything a job writes goes below the folder the cluster names in
``spark.checkpoint.dir``: on a cluster that is shared storage every
executor and a restarted driver can reach, which is what checkpoints,
model folders and published tables need.  A job never invents a local
temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` run on ``inputs``.

    The same job on the same inputs gets the same folder, so a restarted
    streaming job finds its checkpoint and resumes where it stopped.
    """
    key = hashlib.sha1("|".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/deskpulse/{job}/{key}"

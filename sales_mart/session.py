"""Where jobs keep their working tables.

Jobs cut lineage by writing tables into the shared folder the cluster names in
``spark.checkpoint.dir``. When the session names none (a local session), the
SQL warehouse directory is used and registered as the checkpoint folder.
"""

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for working tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sales_mart_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"

"""Spark runtime helpers for shared scratch space, checkpointing and concurrent actions."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunemill.errors import SettingsError
from tunemill.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not is_local_mode(spark):
                raise SettingsError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share."
                )
            folder = _make_temp_subfolder(
                spark, Path(tempfile.gettempdir()).as_uri(), "local"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    return _make_temp_subfolder(spark, shared_folder(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    The checkpoint files are deleted on application exit.
    """
    shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    checkpoint_path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    Folder(df.sparkSession, checkpoint_path).remove_on_exit()
    return checkpointed


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, computed in the same pass."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, F.count("*").alias("rows")))
    return checkpointed, observation.get["rows"]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with other work. All actions finish before the
    first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _make_temp_subfolder(spark: SparkSession, folder: str, purpose: str) -> str:
    return Folder(spark, folder).make_temporary_child(
        f"tunemill-{purpose}-{uuid.uuid4().hex}"
    )

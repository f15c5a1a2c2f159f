"""File system and checkpoint helpers for the cluster's shared storage."""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_COMPLETION_MARKER = "_COMPLETE"
# By default, file streams skip files over a week older than the newest, which often affects copies.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="trialmetry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``.

    The catalog would otherwise resolve a relative path against its own directory.
    """
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read the contents of a small text file."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subfolders in ``folder``."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a marker file that tells readers and restarted jobs the folder is fully written."""
    write_text(spark, f"{folder}/{_COMPLETION_MARKER}", "")


def literal_path(folder: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)


def list_completed_subfolders(
    spark: SparkSession, folder: str, depth: int = 1
) -> list[str]:
    """List the relative paths of subfolders ``depth`` levels down that have a completion marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, f"{literal_path(folder)}/{'*/' * depth}{_COMPLETION_MARKER}"
    )
    marker_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return ["/".join(path.split("/")[-depth - 1 : -1]) for path in marker_paths]

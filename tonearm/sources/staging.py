"""Stage a batch's output in a hidden folder before publishing it."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tonearm.sources.folders import Folder

_STAGING_DIR = "_staged"


def stage_batch(
    spark: SparkSession, path: str, batch_name: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` to overwrite the staging folder under ``path``, and return that folder.

    The folder holds one batch at a time, with a marker file named after the batch once it is
    complete. After a restart, a fully staged batch is reused as is instead of being rewritten.
    """
    staging_path = f"{path}/{_STAGING_DIR}/batch"
    marker = f"_{batch_name}"
    folder = Folder(spark, staging_path)
    if not folder.holds(marker):
        write_fn(staging_path)
        folder.mark(marker)
    return staging_path

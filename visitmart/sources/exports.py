"""Plain Parquet exports for downstream consumers, refreshed in place."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from visitmart.sources.files import Folder, ScratchFolder


def write_export(df: DataFrame, path: str, name: str) -> DataFrame:
    """Replace the Parquet dataset at ``path`` with ``df`` and read it back.

    Unlike Spark's overwrite mode, this never deletes the directory's contents. Output is staged
    and then renamed over ``<name>-00000.parquet`` and so on. Stale files from a larger previous
    export are overwritten with empty Parquet files. Raises ``FileExistsError`` if the directory
    has any other non-hidden content. Rerun the job if it stops while files are being replaced.
    """
    spark = df.sparkSession
    target_dir = Folder(df.sparkSession, path)
    existing_files = {
        filename for filename in target_dir.names() if filename[0] not in "._"
    }
    if not all(
        re.fullmatch(rf"{re.escape(name)}-\d+\.parquet", filename)
        for filename in existing_files
    ):
        raise FileExistsError(f"{path} holds more than an earlier export of {name}")

    # Parquet readers ignore directories whose names start with an underscore.
    staging_dir, empty_part_dir = (
        ScratchFolder(spark, path, "_staged") for _ in range(2)
    )
    try:
        df.write.parquet(staging_dir.path)
        parts = {
            f"{name}-{i:05}.parquet": part
            for i, part in enumerate(_list_part_files(staging_dir))
        }
        if stale_files := existing_files - parts.keys():
            df.limit(0).write.parquet(empty_part_dir.path)
            for filename in stale_files:
                empty_part_dir.copy(
                    _list_part_files(empty_part_dir)[0], target_dir, filename
                )
        for filename, part in parts.items():
            staging_dir.hand_over(part, target_dir, filename)
    finally:
        staging_dir.remove()
        empty_part_dir.remove()
    return spark.read.schema(df.schema).parquet(path)


def _list_part_files(folder: Folder) -> list[str]:
    return sorted(
        filename for filename in folder.names() if filename.endswith(".parquet")
    )

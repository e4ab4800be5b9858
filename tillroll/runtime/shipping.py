"""Distribute this library to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tillroll.runtime.files import Folder
from tillroll.runtime.scratch import application_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tillroll-workers.zip"
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application.

    Skipped if the library was imported from an archive, since `--py-files` has then already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(
            spark, Folder(spark, application_folder(spark)).subfolder_until_exit("code")
        )
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")

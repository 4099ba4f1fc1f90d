"""Distribute this library to the executors, for the few jobs whose tasks run its Python code."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

import farelane
from farelane.sources.folders import Folder
from farelane.sources.workspace import new_work_folder

_ARCHIVE_NAME = "farelane.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors, unless the application already includes it."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if any(path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(farelane), farelane.__name__)
        folder = Folder(spark, new_work_folder(spark, "library"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

"""Distribute this package so a session's Python workers can import it."""

import tempfile
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` already distributed it.
    """
    if _PACKAGE_DIR.is_dir():
        with _SHIP_LOCK:
            _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(spark_context: SparkContext) -> None:
    # Executors fetch the archive through Spark, so it doesn't need to be on shared storage.
    archive_path = (
        Path(tempfile.mkdtemp(prefix="dropgate-")) / f"{_PACKAGE_DIR.name}-modules.zip"
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    spark_context.addPyFile(str(archive_path))

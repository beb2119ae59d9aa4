"""Spark session setup and performance tuning for the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One account or slot can hold a third of the rows; splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Enlarge the codegen cache because iterative and streaming jobs reuse the same generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).resolve().parent
_SHIP_PACKAGE_LOCK = Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, which affect performance only, not results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it so the executors can import it.

    No-op if the package was already shipped or was itself loaded from an archive.
    """
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w") as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))

"""Distribute this package to the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from nightledger import folders

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the package once per application, so that executors can import it even if it is not installed.

    Does nothing if the package was loaded from an archive: it was submitted with the job, so Spark distributes it.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id not in _shipped_app_ids and package_dir.is_dir():
            zip_path = (
                f"{folders.resolve_output_dir(spark, None, package_dir.name)}.zip"
            )
            folders.write_bytes(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
            _shipped_app_ids.add(app_id)

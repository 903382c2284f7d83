"""Cache stage outputs so that a long-running job can resume after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from nightledger import folders

log = logging.getLogger(__name__)

_MARKER_FILE = "_STAGE"


def content_digest(df: DataFrame, parameters: object = None) -> str:
    """Hash the parameters and the DataFrame's contents, independent of row order."""
    row_hash = xxhash64(*(expr for name in df.columns for expr in (name, isnull(name))))
    hash_sum = df.agg(F.sum(row_hash.cast("decimal(20,0)"))).first()[0]
    return hashlib.sha256(repr((hash_sum, parameters)).encode()).hexdigest()[:16]


def fingerprint(
    spark: SparkSession, paths: Sequence[str], parameters: object = None
) -> str:
    """Hash the parameters and the input files' paths, sizes and modification times, without reading their content."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return content_digest(
        files_df.select("path", "length", "modificationTime"), parameters
    )


class StageCache:
    """Stores the output of each job stage in a subdirectory and skips completed stages.

    A stage is complete once its marker file contains the fingerprint of the inputs and parameters. The fingerprint is
    written after the data and cleared before any rewrite, so partial or stale output is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        cache_dir: str,
        input_paths: Sequence[str],
        parameters: object = None,
    ):
        self._spark = spark
        self._folder = cache_dir
        self._fingerprint = fingerprint(spark, input_paths, parameters)
        self.tables: dict[str, DataFrame] = {}

    def is_finished(self, name: str) -> bool:
        """Return whether the stage was completed with the current inputs and parameters."""
        marker = f"{self._folder}/{name}/{_MARKER_FILE}"
        return (
            folders.exists(self._spark, marker)
            and folders.read_text(self._spark, marker) == self._fingerprint
        )

    def run(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write(path)`` unless the stage is already complete, and return the output path."""
        path = f"{self._folder}/{name}"
        if self.is_finished(name):
            log.info("Stage %s is finished; reusing it", name)
            return path
        folders.write_text(self._spark, f"{path}/{_MARKER_FILE}", "in progress")
        write(path)
        folders.create_marker(self._spark, f"{path}/{_MARKER_FILE}", self._fingerprint)
        log.info("Stage %s written to %s", name, path)
        return path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's output table, building it on a cache miss, and record it in ``tables``."""
        output_path = self.run(
            name, lambda path: build().write.parquet(path, "overwrite")
        )
        self.tables[name] = self._spark.read.parquet(output_path)
        return self.tables[name]

"""Versioned storage for output tables with atomic overwrites."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from alertrisk.sources import paths

log = logging.getLogger(__name__)

_VERSION_DIR_PATTERN = re.compile(r"v(\d{6})(-[0-9a-f]+)?")
# Rows per Parquet page. A filter on a sorted column reads whole pages.
LOOKUP_PAGE_ROWS = 2048


def fingerprint(value: object) -> str:
    """Return a short hash of settings or inputs. Their ``repr`` must be stable across processes."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


class VersionedTableStore:
    """A single-writer store of named tables under ``root``.

    Each write creates a new version directory (``root/NAME/v000001``, ``v000002``, ...), and reads use the
    latest version with a ``_SUCCESS`` marker. Overwriting a table therefore needs no rename or delete,
    works on object stores, and leaves the previous version intact if the job fails mid-write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def location(self, name: str) -> str | None:
        """Return the path of a table's latest complete version, or None if there is none."""
        version_dirs = (
            f"{self.root}/{name}/{version[0]}"
            for version in reversed(self._versions(name))
        )
        return next(
            (path for path in version_dirs if paths.is_complete(self.spark, path)), None
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a Parquet table."""
        path = self.location(name)
        if path is None:
            raise FileNotFoundError(f"{self.root} holds no finished table {name}")
        return self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table version and return it read back from storage."""
        return self._write(self._next_folder(name), df)

    def publish_by_key(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Like ``publish``, but optimize the file layout for point lookups on ``key``.

        Rows with the same key go to one file, or several if the key is skewed. Each file is sorted, so page
        statistics narrow a lookup to a page or two, and Bloom filters or dictionaries prune the other files.
        """
        parquet_options = {
            f"parquet.bloom.filter.enabled#{key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.page.row.count.limit": LOOKUP_PAGE_ROWS,
        }
        return self._write(
            self._next_folder(name),
            df.hint("rebalance", key).sortWithinPartitions(key),
            parquet_options,
        )

    def publish_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of a CSV export with a header, and return its path."""
        path = self._next_folder(name)
        df.write.csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return path

    def stage(
        self, name: str, depends_on: object, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run one stage of a restartable job, reusing its table if it was built from the same ``depends_on``."""
        current_path = self.location(name)
        input_hash = fingerprint(depends_on)
        if current_path is not None and current_path.endswith(input_hash):
            log.info("reusing %s", current_path)
            return self.spark.read.parquet(current_path)
        return self._write(f"{self._next_folder(name)}-{input_hash}", build_fn())

    def _write(
        self, path: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        df.write.options(**options or {}).parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def _versions(self, name: str) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_DIR_PATTERN.fullmatch,
                    paths.children(self.spark, f"{self.root}/{name}"),
                ),
            )
        )

    def _next_folder(self, name: str) -> str:
        latest_version = max(
            (int(version[1]) for version in self._versions(name)), default=0
        )
        return f"{self.root}/{name}/v{latest_version + 1:06d}"

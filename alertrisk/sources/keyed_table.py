"""A bucketed, merge-on-read Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertrisk.functions.expressions import (
    aggregate,
    any_of_expr,
    with_sql_columns,
    union_by_name,
)
from alertrisk.sources import paths

DELETED_COLUMN = "deleted"
DEFAULT_BUCKETS = 16
MAX_CHANGES = 16
# Compaction skips the oldest directories as long as each is this many times larger than all newer ones combined.
_BASE_COMPACTION_RATIO = 4
# Point lookups read whole pages and push down one equality predicate per key, a few hundred per scan.
PAGE_ROWS = 256
MAX_LOOKUP_KEYS = 4096
_KEYS_PER_SCAN = 256
# A row's ``slot`` is its bucket ID followed by this many bits of the hash of its first key column.
_HASH_BITS = 40
# Duplicate keys are flagged in a broadcast bitmap of this many 64-bit words.
_BITMAP_WORDS = 1 << 18

_COMMIT_DIR_PATTERN = re.compile(
    r"(\d{10})-(snapshot|changes|compacted)(?:-after-(?P<spared>\d+))?-of-(?P<buckets>\d+)"
)
_BUCKET_DIR_PATTERN = re.compile(r"bucket=(\d+)")


class KeyedTable:
    """A single-writer table in which each bucket consists of a base directory plus delta directories.

    Rows are bucketed by a hash of the first key column. An upsert writes only the changed rows and becomes
    visible once Spark writes the ``_SUCCESS`` marker, so commits are atomic. Deltas contain full rows, which
    makes upserts idempotent. Each bucket is compacted independently once it exceeds ``MAX_CHANGES``
    directories, but its base is rewritten only when the deltas have grown large relative to it.

    The first write fixes the number of ``buckets``; aim for about 1 GB per bucket. Files are sorted by the
    hash of the first key column and use small pages, so a point lookup does not scan the whole bucket.

    If ``retention`` is above 0, directories written by this instance are deleted that many upserts after
    a compaction supersedes them. Directories from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int = DEFAULT_BUCKETS,
        retention: int = 0,
    ):
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._schema = schema
        self._buckets = next(
            (int(commit["buckets"]) for commit in self._commits()), buckets
        )
        self._bucket_of_row = (
            f"int(pmod(xxhash64(string({self._keys[0]})), {self._buckets}))"
        )
        hash_prefix = (
            f"shiftrightunsigned(xxhash64(string({self._keys[0]})), {64 - _HASH_BITS})"
        )
        self._slot_of_row = (
            f"shiftleft(bigint({self._bucket_of_row}), {_HASH_BITS}) + {hash_prefix}"
        )
        self._complete: dict[str, dict[int, str]] = {}
        self._retention = retention
        # Maps each bucket directory written by this instance to the number of upserts since it was superseded.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return any(self._contents(commit[0]) is not None for commit in self._commits())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merge(self._live_folders().values())

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``rows`` on the first key column; join for exact matches.

        Up to ``MAX_LOOKUP_KEYS`` keys cost about one page read each, regardless of table size. Above that
        limit, the matching buckets are scanned in full.
        """
        live_dirs = self._live_folders()
        slots = rows.selectExpr(self._slot_of_row).distinct().take(MAX_LOOKUP_KEYS + 1)
        if 0 < len(slots) <= MAX_LOOKUP_KEYS:
            slot_batches = batched(sorted(row[0] for row in slots), _KEYS_PER_SCAN)
            return union_by_name(
                self._read_slots(batch, live_dirs) for batch in slot_batches
            )
        target_buckets = {
            row[0] for row in rows.selectExpr(self._bucket_of_row).distinct().collect()
        }
        return self._merge(
            dirs for bucket, dirs in live_dirs.items() if bucket in target_buckets
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit("snapshot", rows)

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert at most one row per key and return the rows as written. A true ``DELETED_COLUMN`` deletes the key."""
        written_df = self._commit("changes", changes_df)
        self._compact()
        if self._retention:
            self._expire_own_folders()
        return written_df

    def _compact(self) -> None:
        """Compact the newer directories of buckets with too many deltas. Tombstones remain while older directories do."""
        buckets_by_skip_count = defaultdict(list)
        for dirs in self._live_folders().values():
            if len(dirs) > MAX_CHANGES:
                sizes = [paths.signature(self._spark, path)[0] for path in dirs]
                skip_count = 0
                while skip_count < len(dirs) - 2 and sizes[
                    skip_count
                ] > _BASE_COMPACTION_RATIO * sum(sizes[skip_count + 1 :]):
                    skip_count += 1
                buckets_by_skip_count[skip_count].append(dirs[skip_count:])
        for skip_count, buckets in buckets_by_skip_count.items():
            if skip_count:
                self._commit(f"compacted-after-{skip_count}", self._latest(buckets))
            else:
                self._commit("compacted", self._merge(buckets))

    def _expire_own_folders(self) -> None:
        live_dirs = {path for dirs in self._live_folders().values() for path in dirs}
        for path in self._own_folders.keys() - live_dirs:
            self._own_folders[path] += 1
            if self._own_folders[path] > self._retention:
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)
                del self._own_folders[path]

    def _read_slots(
        self, slots: Sequence[int], live_dirs: dict[int, list[str]]
    ) -> DataFrame:
        """Read the given slots using equality predicates, as ``IN`` skips no pages. Files without slots are fully scanned."""
        pushdown_filter = any_of_expr(
            ["slot IS NULL", *(f"slot = {slot}L" for slot in slots)]
        )
        exact_filter = (
            f"{self._slot_of_row} IN ({', '.join(f'{slot}L' for slot in slots)})"
        )
        buckets = sorted({slot >> _HASH_BITS for slot in slots} & live_dirs.keys())
        return self._merge(
            [live_dirs[bucket] for bucket in buckets],
            f"{pushdown_filter} AND {exact_filter}",
        )

    def _merge(
        self, buckets: Iterable[list[str]], predicate: str = "true"
    ) -> DataFrame:
        return (
            self._latest(buckets, predicate)
            .where(f"NOT {DELETED_COLUMN}")
            .drop(DELETED_COLUMN)
        )

    def _latest(
        self, buckets: Iterable[list[str]], predicate: str = "true"
    ) -> DataFrame:
        """Return the latest row per key. Only the deltas are ranked; base rows are anti-joined against them."""
        buckets = list(buckets)
        schema = (
            StructType(list(self._schema))
            .add(DELETED_COLUMN, "boolean")
            .add("commit_no", "long")
            .add("slot", "long")
        )
        df = self._scan([dirs[0] for dirs in buckets], schema).where(predicate)
        if delta_dirs := [path for dirs in buckets for path in dirs[1:]]:
            changes_df = self._scan(delta_dirs, schema).where(predicate)
            df = (
                self._applied_to_repeats(df, changes_df)
                if predicate == "true"
                else self._applied(df, changes_df)
            )
        return df.drop("commit_no", "slot")

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        recency_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY commit_no DESC)"
        latest_df = (
            with_sql_columns(changes_df, recency=recency_expr)
            .where("recency = 1")
            .drop("recency")
        )
        return latest_df.unionByName(base_df.join(changes_df, self._keys, "left_anti"))

    def _applied_to_repeats(
        self, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Return the same rows as ``_applied``, but usually shuffle only the hash for keys written just once."""
        hash_expr = f"xxhash64({', '.join(self._keys)})"
        word_index = f"key_hash & {_BITMAP_WORDS - 1}"
        bit_mask = "shiftleft(1L, int(shiftrightunsigned(key_hash, 58)))"
        dfs = [
            with_sql_columns(
                with_sql_columns(df, key_hash=hash_expr), key_word=word_index
            )
            for df in (base_df, changes_df)
        ]
        duplicates_df = aggregate(
            union_by_name(dfs), ["key_hash"], writes="count(*)"
        ).where("writes > 1")
        bitmap_df = F.broadcast(
            aggregate(
                with_sql_columns(duplicates_df, key_word=word_index),
                ["key_word"],
                key_bits=f"bit_or({bit_mask})",
            )
        )
        dfs = [df.join(bitmap_df, "key_word", "left") for df in dfs]
        maybe_duplicate = f"coalesce(key_bits & {bit_mask}, 0) != 0"
        deduplicated_df = self._applied(*(df.where(maybe_duplicate) for df in dfs))
        return union_by_name(
            [*(df.where(f"NOT ({maybe_duplicate})") for df in dfs), deduplicated_df]
        ).select(*base_df.columns)

    def _scan(self, dirs: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*dirs)
            if dirs
            else self._spark.createDataFrame([], schema)
        )

    def _commits(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _COMMIT_DIR_PATTERN.fullmatch,
                    paths.children(self._spark, self._root),
                ),
            )
        )

    def _contents(self, commit_name: str) -> dict[int, str] | None:
        """Return a commit's directory per bucket, or None if incomplete. Completed commits are immutable and cached."""
        commit_dir = f"{self._root}/{commit_name}"
        if commit_name not in self._complete and paths.is_complete(
            self._spark, commit_dir
        ):
            bucket_matches = filter(
                None,
                map(
                    _BUCKET_DIR_PATTERN.fullmatch,
                    paths.children(self._spark, commit_dir),
                ),
            )
            self._complete[commit_name] = {
                int(match[1]): f"{commit_dir}/{match[0]}" for match in bucket_matches
            }
        return self._complete.get(commit_name)

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each bucket's base directory followed by its delta directories in commit order."""
        live_dirs = defaultdict(list)
        for commit in self._commits():
            if (bucket_dirs := self._contents(commit[0])) is None:
                continue
            if commit[2] == "snapshot":
                live_dirs.clear()
            retained_count = (
                None if commit[2] == "changes" else int(commit["spared"] or 0)
            )
            for bucket, path in bucket_dirs.items():
                live_dirs[bucket] = [*live_dirs[bucket][:retained_count], path]
        return live_dirs

    def _commit(self, kind: str, rows: DataFrame) -> DataFrame:
        commit_no = max((int(commit[1]) for commit in self._commits()), default=0) + 1
        commit_name = f"{commit_no:010d}-{kind}-of-{self._buckets}"
        metadata_columns = {
            DELETED_COLUMN: (
                DELETED_COLUMN if DELETED_COLUMN in rows.columns else "false"
            ),
            "commit_no": f"{commit_no}L",
        }
        bucketed_df = with_sql_columns(
            rows, **metadata_columns, slot=self._slot_of_row, bucket=self._bucket_of_row
        )
        writer = (
            bucketed_df.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "slot", *self._keys)
            .write
        )
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy("bucket")
        writer.parquet(f"{self._root}/{commit_name}", compression="zstd")
        written_dirs = list(self._contents(commit_name).values())
        self._own_folders |= dict.fromkeys(written_dirs, 0)
        return self._scan(written_dirs, rows.schema)

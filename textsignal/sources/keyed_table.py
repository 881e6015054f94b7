"""A copy-on-write Parquet table with one row per key, maintained through upserts."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    desc,
    from_json,
    lit,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from textsignal.operators.execution import persisted, create_small_dataframe
from textsignal.operators.ranking import top_n_per_group
from textsignal.sources.folders import (
    JsonDocumentLog,
    read_footer_stats,
    list_visible_names,
)

# Once a table has MAX_SMALL_FILES files with fewer than SMALL_FILE_ROWS rows, the next merge compacts them.
SMALL_FILE_ROWS = 100_000
MAX_SMALL_FILES = 32
# A key with more than MAX_ROWS_PER_KEY rows in one merge is a hot key, detected with a top-k sketch.
MAX_ROWS_PER_KEY = 1_000
SKETCHED_KEYS = 1_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path``, deduplicated on ``keys`` by keeping the row with the highest ``newest_by``.

    The table consists of the files listed in its latest commit. A merge writes new files before
    committing, so an interrupted merge leaves the table unchanged and can be retried. Files are
    range-partitioned by key, and the commit records their key ranges. A merge scans only the files whose
    range overlaps the changes, and rewrites only those containing a changed key. Replaced files are
    retained for in-flight readers. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, which is empty before the first merge."""
        return self._read_files(self._current_files())

    def merge(
        self,
        changes_df: DataFrame,
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert changes: insert rows with new keys and replace existing rows with newer versions.

        ``changes_df`` may contain duplicate keys. ``complete`` is applied to all rows about to be written, both
        new and existing. It can add derived columns, which avoids caching and shuffling them with the changes.
        """
        files = self._current_files()
        write_id = uuid.uuid4().hex
        with persisted(changes_df):
            key_range = (
                to_json(self._key_range(), _LOSSLESS_JSON_OPTIONS)
                if files
                else lit(None)
            )
            n_changes, changes_range_json, hot_key_hashes = changes_df.agg(
                count("*"), key_range, self._frequent_hashes()
            ).first()
            if n_changes == 0:
                return
            upserts_df = self._thin_out(changes_df, hot_key_hashes)
            files_to_rewrite = self._files_holding(
                upserts_df,
                self._files_overlapping(changes_df, changes_range_json, files),
            )
            small_files = {
                name
                for name, stats in files.items()
                if stats["n_rows"] < SMALL_FILE_ROWS
            }
            if len(small_files) >= MAX_SMALL_FILES:
                files_to_rewrite |= small_files
            combined_df = (
                upserts_df.unionByName(self._read_files(files_to_rewrite))
                if files_to_rewrite
                else upserts_df
            )
            merged_df = complete(
                self.newest_rows(combined_df.repartitionByRange(*self.keys))
            )
            merged_df.write.parquet(f"{self.path}/data/{write_id}")
        new_files = [
            f"{write_id}/{name}"
            for name in list_visible_names(self.spark, f"{self.path}/data/{write_id}")
        ]
        unchanged_files = {
            name: stats for name, stats in files.items() if name not in files_to_rewrite
        }
        self._commits.append(
            {
                "files": unchanged_files
                | self._describe(
                    new_files, use_footers=self._has_integer_key(merged_df)
                )
            }
        )

    def newest_rows(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        order_by = [desc(column) for column in self.newest_by]
        return top_n_per_group(df, self.keys, order_by, limit=1).drop("rank_no")

    @cached_property
    def _commits(self) -> JsonDocumentLog:
        return JsonDocumentLog(self.spark, f"{self.path}/commits")

    def _current_files(self) -> dict[str, dict]:
        commit = self._commits.latest()
        if commit and isinstance(commit["files"], list):
            # Legacy commits list file names without statistics.
            return self._describe(commit["files"])
        return commit["files"] if commit else {}

    def _read_files(self, files: Collection[str]) -> DataFrame:
        paths = [f"{self.path}/data/{name}" for name in sorted(files)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _read_keys(self, files: Collection[str]) -> DataFrame:
        file_name = substring_index("_metadata.file_path", "/", -2).alias("name")
        return self._read_files(files).select(*self.keys, file_name)

    def _key_range(self) -> Column:
        key = struct(*self.keys)
        return struct(F.min(key).alias("low"), F.max(key).alias("high"))

    def _frequent_hashes(self) -> Column:
        top_keys = call_function(
            "approx_top_k", xxhash64(*self.keys), lit(SKETCHED_KEYS), lit(SKETCHED_KEYS)
        )
        return F.filter(top_keys, lambda entry: entry["count"] > MAX_ROWS_PER_KEY)[
            "item"
        ]

    def _thin_out(self, changes_df: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
        """Deduplicate hot keys to avoid skew, since range partitioning sends all rows of a key to one task."""
        if not hot_key_hashes:
            return changes_df
        is_hot_key = xxhash64(*self.keys).isin(hot_key_hashes)
        return changes_df.filter(~is_hot_key).unionByName(
            self.newest_rows(changes_df.filter(is_hot_key))
        )

    def _has_integer_key(self, df: DataFrame) -> bool:
        """Return whether the key is a single integer column whose type in ``df`` matches the table schema."""
        actual_dtypes, expected_dtypes = (
            frame.select(*self.keys).dtypes for frame in (df, self._read_files([]))
        )
        return actual_dtypes == expected_dtypes and [
            dtype for _, dtype in expected_dtypes
        ] in (["int"], ["bigint"])

    def _describe(
        self, files: Collection[str], use_footers: bool = False
    ) -> dict[str, dict]:
        """Return each file's row count and key range. Footers are exact for an integer key; other keys need a scan."""
        file_stats = {
            name: stats
            for name in files
            if use_footers and (stats := self._footer_entry(name))
        }
        if files_to_scan := [name for name in files if name not in file_stats]:
            key_range = to_json(self._key_range(), _LOSSLESS_JSON_OPTIONS)
            stats_df = (
                self._read_keys(files_to_scan)
                .groupBy("name")
                .agg(count("*"), key_range)
            )
            file_stats |= {
                name: {"n_rows": n_rows, "keys": range_json}
                for name, n_rows, range_json in stats_df.collect()
            }
        return file_stats

    def _footer_entry(self, name: str) -> dict | None:
        [key] = self.keys
        if (
            footer_stats := read_footer_stats(
                self.spark, f"{self.path}/data/{name}", key
            )
        ) is None:
            return None
        n_rows, min_key, max_key = footer_stats
        return {
            "n_rows": n_rows,
            "keys": json.dumps({"low": {key: min_key}, "high": {key: max_key}}),
        }

    def _files_overlapping(
        self,
        changes_df: DataFrame,
        changes_range_json: str | None,
        files: dict[str, dict],
    ) -> list[str]:
        if not files:
            return []
        range_type = (
            changes_df.agg(self._key_range().alias("keys")).schema["keys"].dataType
        )
        changes_range = from_json(
            lit(changes_range_json), range_type, _LOSSLESS_JSON_OPTIONS
        )
        file_range = from_json("keys", range_type, _LOSSLESS_JSON_OPTIONS)
        files_df = create_small_dataframe(
            self.spark,
            [(name, files[name]["keys"]) for name in files],
            "name string, keys string",
        )
        overlapping_df = files_df.filter(
            (file_range["low"] <= changes_range["high"])
            & (file_range["high"] >= changes_range["low"])
        )
        return [row.name for row in overlapping_df.collect()]

    def _files_holding(self, changes_df: DataFrame, files: Collection[str]) -> set[str]:
        if not files:
            return set()
        existing_df = self._read_keys(files)
        matched_df = existing_df.join(
            changes_df,
            [existing_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
            "left_semi",
        )
        return {row.name for row in matched_df.select("name").distinct().collect()}

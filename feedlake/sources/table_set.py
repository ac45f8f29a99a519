"""Versioned Parquet tables with atomic multi-table commits.

Every write is staged in a new directory that is invisible to readers. Publishing then creates a
small manifest that points to the current directory of each table::

    <root>/_versions/0000000007.json
    <root>/fact_content/v7-3f9c.../part-*.parquet

If a job fails before publishing, readers still see the previous version and the staged directories
are ignored. Small upserts to a large table can be written as a patch: an additional directory that
is merged on read, replacing rows with the same key.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.errors import ConcurrentPublishError, MissingInputError
from feedlake.sources import files
from feedlake.sources.key_ranges import build_key_range_predicate

_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


class TableSet:
    """The latest published snapshot under ``root``, plus changes staged by this instance."""

    # Each patch adds read overhead, so compact the patches once their count exceeds this limit.
    max_patches = 16

    # Compaction rewrites the full table only once patches reach this fraction of the base size.
    rewrite_share = 0.25

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        manifest_path = files.last_glob_match(spark, f"{self.root}/_versions/*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, int | str] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table. Given a schema, select its columns and treat a missing table as empty.

        ``matching`` restricts the result to the given keys. Its first column must be an integer
        ID, whose ranges are pushed down to the scan for data skipping.
        """
        if name not in self:
            if schema is None:
                raise MissingInputError(
                    f"no table {name} is published under {self.root}"
                )
            return files.create_empty_dataframe(self.spark, schema)
        table = self._tables[name]
        base_df = self._read_part(table["base"])
        filter_by_keys = _build_key_filter(matching)
        df = filter_by_keys(base_df)
        if table["patches"]:
            key = table["key"]
            patches_df = filter_by_keys(self._read_patches(table["patches"]))
            unchanged_df = df.join(patches_df.select(*key), key, "left_anti").select(
                *base_df.columns
            )
            df = _union([unchanged_df, _get_latest_per_key(patches_df, key)])
        return df if schema is None else df.select(*schema.names)

    def revision(self, name: str) -> str:
        """Return a unique identifier for the table's current revision."""
        return self._parts(name)[-1]["folder"]

    def changes_since(self, name: str, revision: str | None) -> DataFrame | None:
        """Return a superset of the rows upserted since ``revision``.

        Returns None if the revision is no longer tracked, such as after a full rewrite.
        """
        table = self._tables[name]
        parts = self._parts(name)
        revisions = [part["folder"] for part in parts]
        if revision in revisions:
            patches = parts[revisions.index(revision) + 1 :]
        elif revision in table.get("merged", ()):
            patches = table["patches"]
        else:
            return None
        if not patches:
            return self.read(name).limit(0)
        return _get_latest_per_key(self._read_patches(patches), table["key"])

    def high_water_mark(
        self, name: str, column: str, extra_columns: Sequence[str] = ()
    ) -> int:
        """Return the maximum of an integer column across the table's files, floored at 0.

        Files are immutable, so each directory's statistics are computed once and cached in the
        manifest. Statistics for ``extra_columns`` are computed in the same scan.
        """
        max_values = [0]
        for part in self._parts(name) if name in self else []:
            stats = part.setdefault("highest", {})
            if column not in stats:
                columns = list({column, *extra_columns})
                max_row = self._read_part(part).agg(*map(F.max, columns)).first()
                stats.update(
                    {col_name: value or 0 for col_name, value in zip(columns, max_row)}
                )
            max_values.append(stats[column])
        return max(max_values)

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the new files."""
        part = self._write_part(name, df)
        self._tables[name] = {"base": part, "patches": []}
        return self._read_part(part)

    def patch(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Upsert rows by a unique, non-null key, writing and reading back only those rows."""
        if name not in self:
            return self.write(name, df)
        table = self._tables[name]
        part = self._write_part(name, df)
        table["key"] = key
        table["patches"].append(part)
        if len(table["patches"]) > self.max_patches:
            self._compact(name)
        return self._read_part(part)

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        if not files.exists(self.spark, location):
            raise MissingInputError(f"no table at {location}")
        fs, path = files.get_file_system(self.spark, location)
        part = {
            "folder": fs.makeQualified(path).toString(),
            "schema": schema.jsonValue(),
        }
        self._tables[name] = {"base": part, "patches": []}

    def publish(self) -> None:
        """Atomically commit all staged changes and ``notes``."""
        version = self.version + 1
        manifest = json.dumps(
            {"version": version, "notes": self.notes, "tables": self._tables}
        )
        if not files.create_text_if_absent(
            self.spark, f"{self.root}/_versions/{version:010}.json", manifest
        ):
            raise ConcurrentPublishError(
                f"version {version} of {self.root} exists already"
            )
        self.version = version

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and failed writes, for external cleanup."""
        active_paths = tuple(
            part["folder"] for name in self._tables for part in self._parts(name)
        )
        return [
            path
            for path in files.glob(self.spark, f"{self.root}/*/v[0-9]*-*")
            if not path.endswith(active_paths) and _parse_version(path) <= self.version
        ]

    def _parts(self, name: str) -> list[dict]:
        return [self._tables[name]["base"], *self._tables[name]["patches"]]

    def _compact(self, name: str) -> None:
        table = self._tables[name]
        key, patches = table["key"], table["patches"]
        base_size, *patch_sizes = (
            files.size(self.spark, self._location(p)) for p in self._parts(name)
        )
        if sum(patch_sizes) >= self.rewrite_share * base_size:
            self.write(name, _cluster_by_key(self.read(name), key))
        else:
            merged_df = _cluster_by_key(
                _get_latest_per_key(self._read_patches(patches), key), key
            )
            table["merged"] = [patch["folder"] for patch in patches]
            table["patches"] = [self._write_part(name, merged_df)]

    def _write_part(self, name: str, df: DataFrame) -> dict:
        relative_path = f"{name}/v{self.version + 1}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{relative_path}")
        return {"folder": relative_path, "schema": df.schema.jsonValue()}

    def _read_part(self, part: dict) -> DataFrame:
        schema = StructType.fromJson(part["schema"])
        return self.spark.read.schema(schema).parquet(self._location(part))

    def _location(self, part: dict) -> str:
        # Managed paths are relative so the root can be relocated; external paths are full URIs.
        return (
            part["folder"]
            if ":/" in part["folder"]
            else f"{self.root}/{part['folder']}"
        )

    def _read_patches(self, patches: list[dict]) -> DataFrame:
        return _union(
            self._read_part(part).withColumn("_patch", F.lit(patch_index))
            for patch_index, part in enumerate(patches)
        )


def _build_key_filter(keys_df: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    if keys_df is None:
        return lambda df: df
    in_range = build_key_range_predicate(keys_df, keys_df.columns[0])
    return lambda df: df.filter(in_range).join(
        keys_df.distinct(), keys_df.columns, "left_semi"
    )


def _cluster_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def _get_latest_per_key(patches_df: DataFrame, key: list[str]) -> DataFrame:
    last_patch = F.max("_patch").over(Window.partitionBy(*key))
    latest_df = patches_df.withColumn("_last", last_patch).filter(
        F.col("_patch") == F.col("_last")
    )
    return latest_df.drop("_patch", "_last")


def _parse_version(path: str) -> int:
    return int(path.rsplit("/v", 1)[1].split("-")[0])

"""A Parquet table with atomic commits that requires only a file system.

Each write goes to a new directory and becomes visible once a small commit file references it. A job that
fails before committing leaves the previous version readable, and a duplicate :class:`WriteId` is ignored.
Old directories are never deleted. Only one writer is supported at a time; a concurrent writer fails on commit.
"""

import dataclasses
import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotemill import files

MergeRule = Literal["sum", "min", "max"]

_MERGE_RULES = {"sum": F.sum, "min": F.min, "max": F.max}
_LAYERS_PER_COMPACTION = 8


class WriteId(NamedTuple):
    """Idempotency key for a write, such as a micro-batch. ``number`` must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. ``layers`` holds (directory, write count) pairs, oldest first."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    rules: dict[str, MergeRule] = field(default_factory=dict)
    layers: list[tuple[str, int]] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    newest_by: list[str] = field(default_factory=list)


class StoredTable:
    """The table at ``path``. An instance sees the version current at its creation, plus its own writes.

    If ``schema`` is given, the table can be read before the first write. Otherwise, that write sets the schema.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._path = path
        self._commit_folder = posixpath.join(path, "_commits")
        self._head = self._latest_commit() or _Commit(
            schema=StructType.fromDDL(schema).jsonValue() if schema else {}
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._head.version

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version > 0

    def holds(self, step: WriteId) -> bool:
        """Return whether the write identified by ``step`` has already been committed."""
        return self._head.steps.get(step.writer, -1) >= step.number

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to ``keys``. Later writes do not affect it."""
        if not self._head.schema:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        return self._read_layers(self._head, self._head.layers, keys)

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Return the earlier layers and the latest layer (the last write and any compacted into it) separately."""
        layers = self._head.layers
        return self._read_layers(self._head, layers[:-1]), self._read_layers(
            self._head, layers[-1:]
        )

    def replace(self, rows: DataFrame, step: WriteId | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(
            rows,
            dataclasses.replace(self._head, key=[], rules={}, newest_by=[], layers=[]),
            step,
        )

    def append(self, rows: DataFrame, step: WriteId | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, self._head, step)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        rules: Mapping[str, MergeRule] | None = None,
        step: WriteId | None = None,
        newest_by: Sequence[str] = (),
    ) -> None:
        """Insert or update ``rows``, which must be unique on ``key``.

        Each column takes the latest value unless ``rules`` specifies an aggregation. The latest row is the one with
        the greatest ``newest_by``, falling back to write order. Only ``rows`` are written; they are merged with
        existing rows on read or during compaction.
        """
        base = dataclasses.replace(
            self._head,
            key=list(key),
            rules=dict(rules or {}),
            newest_by=list(newest_by),
        )
        self._write(rows, base, step)

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version, for use in a retention policy."""
        referenced = {folder for folder, _ in self._head.layers}
        names = files.list_names(self._spark, self._path)
        return [
            posixpath.join(self._path, name)
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    def _latest_commit(self) -> _Commit | None:
        names = files.list_names(self._spark, self._commit_folder)
        if not names:
            return None
        return _Commit(
            **json.loads(
                files.read_text(
                    self._spark, posixpath.join(self._commit_folder, names[-1])
                )
            )
        )

    def _write(self, rows: DataFrame, base: _Commit, step: WriteId | None) -> None:
        if step and self.holds(step):
            return
        if (
            base.schema
            and StructType.fromJson(base.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"{rows.schema.simpleString()} does not fit the table in {self._path}"
            )
        write_ids = {**base.steps, step.writer: step.number} if step else base.steps
        layers = [*base.layers, (self._save(rows), 1)]
        changes = {
            "version": base.version + 1,
            "schema": rows.schema.jsonValue(),
            "layers": layers,
            "steps": write_ids,
        }
        commit = self._compacted(dataclasses.replace(base, **changes))
        commit_file = posixpath.join(self._commit_folder, f"{commit.version:012d}.json")
        files.publish_text(self._spark, commit_file, json.dumps(asdict(commit)))
        self._head = commit

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact consecutive layers with equal write counts, so n writes need O(log n) layers and rewrites per row."""
        layers = commit.layers
        while len(layers) >= _LAYERS_PER_COMPACTION:
            older, candidates = (
                layers[:-_LAYERS_PER_COMPACTION],
                layers[-_LAYERS_PER_COMPACTION:],
            )
            write_counts = [count for _, count in candidates]
            if len(set(write_counts)) > 1:
                break
            layers = [
                *older,
                (self._save(self._read_layers(commit, candidates)), sum(write_counts)),
            ]
        return dataclasses.replace(commit, layers=layers)

    def _save(self, rows: DataFrame) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(posixpath.join(self._path, folder))
        return folder

    def _read_layers(
        self,
        commit: _Commit,
        layers: list[tuple[str, int]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else rows.join(keys, keys.columns, "left_semi").select(*rows.columns)
            )

        schema = StructType.fromJson(commit.schema)
        if not layers:
            return self._spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        reader = self._spark.read.schema(schema)
        paths = [posixpath.join(self._path, folder) for folder, _ in layers]
        if not commit.key or len(paths) == 1:
            return filter_by_keys(reader.parquet(*paths))
        layer_dfs = (
            reader.parquet(path).withColumn("_layer", F.lit(index))
            for index, path in enumerate(paths)
        )
        merge_exprs = [
            _merge_column(column, commit)
            for column in schema
            if column.name not in commit.key
        ]
        return (
            filter_by_keys(reduce(DataFrame.union, layer_dfs))
            .groupBy(*commit.key)
            .agg(*merge_exprs)
            .select(*schema.names)
        )


def _merge_column(column: StructField, commit: _Commit) -> Column:
    """Build the aggregate expression that merges ``column`` across layers for each key."""
    rule = commit.rules.get(column.name)
    sort_key = (
        F.struct(*commit.newest_by, "_layer") if commit.newest_by else F.col("_layer")
    )
    value = _MERGE_RULES[rule](column.name) if rule else F.max_by(column.name, sort_key)
    return value.cast(column.dataType).alias(column.name)

"""A versioned store of Parquet tables with atomic multi-table commits.

Spark cannot merge into a Parquet table or safely overwrite one that it is reading. Every write
therefore goes to a new folder, and a versioned manifest lists the folders that make up each table::

    <location>/tuition/write=<id>/year=2019/part-....parquet
    <location>/_versions/7.json

Readers see only the folders in the latest manifest. A job that fails midway leaves the store
unchanged, and no data is ever overwritten or deleted. A plain folder of ``<table>.parquet`` files
opens as version 0.
"""

import dataclasses
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.concurrency import run_concurrently
from quadrangle.schema import (
    DELIVERY_TABLES,
    FACT_TABLES,
    STORE_TABLES,
    to_ddl,
    id_column,
)
from quadrangle.sources.folders import Folder, literal_path, write_table

_WRITE_FOLDER = "/write="


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a version since this job opened the store."""


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema, partition column and data folders.

    ``last_id`` is a fact table's id high-water mark, if known. It avoids a scan on every load.
    """

    columns: dict[str, str]
    partition_by: str | None = None
    folders: tuple[str, ...] = ()
    last_id: int | None = None

    @classmethod
    def declared(cls, name: str) -> "Table":
        """Return an empty table with its declared schema. Fact tables are partitioned by year."""
        columns = (STORE_TABLES | DELIVERY_TABLES)[name]
        return cls(columns, "year", last_id=0) if name in FACT_TABLES else cls(columns)

    @classmethod
    def like(cls, rows: DataFrame, partition_by: str | None = None) -> "Table":
        """Return an empty table with the schema of ``rows``."""
        return cls(dict(rows.dtypes), partition_by)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast ``rows`` to this table's schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({column if column in input_columns else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True, eq=False)
class Store(Mapping[str, DataFrame]):
    """An immutable snapshot of a store, exposed as a mapping from table names to DataFrames.

    ``create``, ``drop`` and ``write`` return a staged snapshot, which can be read and validated
    like any other. ``publish`` commits a staged snapshot, making it visible to other readers.
    """

    spark: SparkSession
    folder: Folder
    version: int
    tables: dict[str, Table]
    progress: dict[str, int]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open the latest published snapshot at ``location``, which need not exist yet."""
        folder = Folder(spark.sparkContext, str(location))
        version = _find_latest_version(folder)
        if version == 0:
            unversioned_tables = {
                name: dataclasses.replace(
                    Table.declared(name), folders=(file_name,), last_id=None
                )
                for name in (*STORE_TABLES, *DELIVERY_TABLES)
                if folder.contains(file_name := f"{name}.parquet")
            }
            return cls(spark, folder, version, unversioned_tables, {})
        manifest = json.loads(folder.read_text(_version_file(version)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return cls(spark, folder, version, tables, manifest["progress"])

    @property
    def location(self) -> str:
        """The root path of the store."""
        return self.folder.location

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"no table {name} in {self.location}")
        table = self.tables[name]
        scans = []
        for base_path, paths in groupby(
            self._paths(table), lambda p: p.rpartition(_WRITE_FOLDER)[0]
        ):
            reader = self.spark.read.schema(to_ddl(table.columns))
            if base_path:
                reader = reader.option("basePath", base_path)
            scans.append(
                reader.parquet(*map(literal_path, paths)).selectExpr(*table.columns)
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else table.conform(self.spark.range(0))
        )

    def create(self, tables: Mapping[str, Table]) -> "Store":
        """Return a staged snapshot with the given tables added."""
        if existing_names := sorted(self.tables.keys() & tables.keys()):
            raise ValueError(f"tables exist already: {', '.join(existing_names)}")
        return dataclasses.replace(self, tables=self.tables | dict(tables))

    def drop(self, names: Iterable[str]) -> "Store":
        """Stage dropping the given tables, if they exist. Their data files are not deleted."""
        dropped_names = set(names)
        remaining_tables = {
            name: table
            for name, table in self.tables.items()
            if name not in dropped_names
        }
        return dataclasses.replace(self, tables=remaining_tables)

    def write(
        self,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> "Store":
        """Return a staged snapshot with some tables appended to and others overwritten.

        The writes run concurrently. A missing table is created with its declared schema if it is
        a store table, and otherwise with the schema of its DataFrame.
        """
        replace = replace or {}
        dfs_by_table = {**(append or {}), **replace}
        write_tasks = [
            partial(self._save, name, df, name in replace)
            for name, df in dfs_by_table.items()
        ]
        updated_tables = dict(
            zip(dfs_by_table, run_concurrently(self.spark, write_tasks))
        )
        return dataclasses.replace(self, tables=self.tables | updated_tables)

    def replace_partitions(self, name: str, rows: DataFrame) -> "Store":
        """Stage a dynamic partition overwrite, replacing only the partitions found in ``rows``."""
        table = self._save(name, rows, replaces=False)
        latest_folders = {}
        prefix = f"{table.partition_by}="
        for folder, path in zip(table.folders, self._paths(table)):
            if (basename := folder.rpartition("/")[2]).startswith(prefix):
                latest_folders[basename] = folder
            else:
                entries = Folder(self.spark.sparkContext, path).names()
                latest_folders |= {
                    entry: f"{folder}/{entry}"
                    for entry in entries
                    if entry.startswith(prefix)
                }
        table = dataclasses.replace(table, folders=tuple(latest_folders.values()))
        return dataclasses.replace(self, tables=self.tables | {name: table})

    def publish(self, progress: Mapping[str, int] | None = None) -> "Store":
        """Commit this snapshot as the next version, along with each stream's last batch id."""
        version = self.version + 1
        progress = self.progress | dict(progress or {})
        tables = {
            name: dataclasses.asdict(table) for name, table in self.tables.items()
        }
        try:
            manifest = json.dumps({"tables": tables, "progress": progress}, indent=1)
            self.folder.write_text(_version_file(version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} has changed; run the job again"
            ) from error
        return dataclasses.replace(self, version=version, progress=progress)

    def copy_to(self, location: str, replace: bool = False) -> "Store":
        """Publish a shallow clone of this snapshot at ``location``, sharing the data files.

        Raises ``FileExistsError`` if the target already has tables, unless ``replace`` is set.
        """
        tables = {
            name: dataclasses.replace(table, folders=tuple(self._paths(table)))
            for name, table in self.tables.items()
        }
        target = Store.open(self.spark, location)
        if target.location == self.location:
            return self
        if not replace:
            target.require_unused()
        return dataclasses.replace(target, tables=tables).publish()

    def require_unused(self) -> "Store":
        """Return this store, or raise if it has tables that a copy would overwrite."""
        if self.tables:
            raise FileExistsError(
                f"{self.location} holds tables already; give it as the source too, to go on from "
                "them, or choose a new target"
            )
        return self

    def _save(self, name: str, rows: DataFrame, replaces: bool) -> Table:
        """Write ``rows`` to a new folder and return the updated table metadata."""
        table = self.tables.get(name) or _new_table(name, rows)
        folder = f"{name}{_WRITE_FOLDER}w{uuid.uuid4().hex}"
        rows = table.conform(rows)
        last_id = table.last_id
        observation = None
        if name in FACT_TABLES and (replaces or last_id is not None):
            rows = rows.observe(
                observation := Observation(), F.max(id_column(name)).alias("id")
            )
        write_table(rows, f"{self.location}/{folder}", table.partition_by)
        if observation is not None:
            last_id = max(last_id or 0, observation.get["id"] or 0)
        retained_folders = () if replaces else table.folders
        return dataclasses.replace(
            table, folders=(*retained_folders, folder), last_id=last_id
        )

    def _paths(self, table: Table) -> list[str]:
        return [f if ":/" in f else f"{self.location}/{f}" for f in table.folders]


def _new_table(name: str, rows: DataFrame) -> Table:
    return Table.declared(name) if name in STORE_TABLES else Table.like(rows)


def _version_file(version: int) -> str:
    return f"_versions/{version}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no listing."""
    version, step = 0, 1
    while step:
        if folder.contains(_version_file(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version

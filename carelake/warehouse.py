"""Where warehouse tables live and how jobs read and write them.

A warehouse is a mapping from table name to one or more Parquet locations.
Base tables are read where they are; jobs never write into a location that
they read.  Appends go to a separate directory that is added to the table's
locations, and rewrites go to a fresh directory that replaces them, so a
failed job leaves every table readable and a rerun can pick up from there.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import WAREHOUSE_SCHEMAS

WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system (any scheme)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    fs, hpath = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Sorted child directories of ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of every data file in the folder ``path``."""
    fs, hpath = _fs_path(spark, path)
    return [f.getLen() for f in fs.listStatus(hpath) if f.isFile() and f.getPath().getName()[0] not in "_."]


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or stage intermediate tables write below it,
    never to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder for one job's output."""
    return f"{shared_work_dir(spark).rstrip('/')}/carelake-{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """Table name -> Parquet locations, read with the declared schemas."""

    spark: SparkSession
    locations: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str, tables: list[str] | None = None) -> "Warehouse":
        """Tables stored as ``<root>/<name>.parquet`` (file or directory)."""
        names = tables or WAREHOUSE_TABLES
        return cls(spark, {name: (f"{root.rstrip('/')}/{name}.parquet",) for name in names})

    def table(self, name: str) -> DataFrame:
        paths = self.locations.get(name)
        if not paths:
            raise KeyError(f"warehouse has no table {name!r}")
        schema = WAREHOUSE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_locations(self, name: str, paths: tuple[str, ...] | list[str]) -> "Warehouse":
        locations = dict(self.locations)
        locations[name] = tuple(paths)
        return Warehouse(self.spark, locations)

    def with_appended(self, name: str, path: str) -> "Warehouse":
        current = self.locations.get(name, ())
        if path in current:
            return self
        return self.with_locations(name, (*current, path))

    def rewrite(self, name: str, df: DataFrame, target_root: str) -> "Warehouse":
        """Write ``df`` as a new version of ``name`` below ``target_root`` and point the table at it."""
        path = f"{target_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
        conform(df, name).write.mode("errorifexists").parquet(path)
        return self.with_locations(name, (path,))

    def split_files(self, name: str, column: str, keys: DataFrame) -> tuple["Warehouse", "Warehouse"]:
        """The files of ``name`` with a row whose ``column`` is in ``keys`` (one column), and all its other files."""
        rows = self.table(name).select(column, F.col("_metadata.file_path").alias("_path"))
        found = rows.join(keys.toDF("_key"), F.col(column) == F.col("_key"), "left_semi").select("_path").distinct()
        plain = lambda path: unquote(path).replace("file:///", "file:/", 1)
        touched = {plain(row["_path"]) for row in found.collect()}
        files = [plain(path) for path in self.table(name).inputFiles()]
        return (self.with_locations(name, [f for f in files if f in touched]),
                self.with_locations(name, [f for f in files if f not in touched]))


def as_warehouse(spark: SparkSession, warehouse: "Warehouse | str") -> Warehouse:
    """Accept either a Warehouse or the folder that holds ``<name>.parquet`` tables."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse.at(spark, warehouse)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` to the declared columns and types of warehouse table ``name``."""
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


LOADED_TABLES = ["patients", "admissions", "lab_results", "etl_run_log"]


def run_folder(target: str, run_id: str) -> str:
    """Where one run writes its tables, each as ``<folder>/<table>``."""
    return f"{target.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, folder: str, replaces: dict[str, list[str]] | None = None) -> None:
    """Make everything a run wrote below ``folder`` part of the warehouse, in one step.

    The step creates one file, ``published/<run>.<table>.<table>...``, so that
    readers learn of all runs and their tables from one listing.  ``replaces``
    names, per table, the runs whose rows this one holds instead.
    """
    target, run_id = folder.rsplit("/runs/", 1)
    tables = [path.rsplit("/", 1)[-1] for path in list_subdirs(spark, folder)]
    name = ".".join([run_id, *(table for table in tables if table in WAREHOUSE_SCHEMAS)])
    text = json.dumps(replaces).encode() if replaces else b""
    fs, written = _fs_path(spark, f"{folder}/_marker")
    out = fs.create(written)
    out.write(text)
    out.close()
    _, marker = _fs_path(spark, f"{target}/published/{name}")
    fs.mkdirs(marker.getParent())
    if not fs.rename(written, marker):
        raise OSError(f"could not publish {folder}")


def _markers(spark: SparkSession, target: str, run_prefix: str = "") -> list:
    fs, folder = _fs_path(spark, f"{target.rstrip('/')}/published")
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted((m for m in found if m.getPath().getName().startswith(run_prefix)), key=lambda m: m.getPath().getName())


def published_runs(spark: SparkSession, target: str, run_prefix: str = "") -> list[str]:
    """Folders of the runs below ``target`` that were published; others never finished and are ignored."""
    return [run_folder(target, m.getPath().getName().split(".")[0]) for m in _markers(spark, target, run_prefix)]


def published_parts(spark: SparkSession, target: str) -> dict[str, list[str]]:
    """Table -> ids of the published runs that hold its rows.

    A run that replaces others counts only if all of them still hold rows, so
    if two replaced the same ones, readers agree on the first by name.
    """
    parts: dict[str, list[str]] = {}
    replacing = []
    for marker in _markers(spark, target):
        run_id, *tables = marker.getPath().getName().split(".")
        if marker.getLen():
            replacing.append((run_id, json.loads(spark.read.text(marker.getPath().toString(), wholetext=True).first()[0])))
            continue
        for table in tables:
            parts.setdefault(table, []).append(run_id)
    for run_id, replaced in replacing:
        for table, runs in replaced.items():
            live = parts.get(table, [])
            if set(runs) <= set(live):
                parts[table] = [run for run in live if run not in set(runs)] + [run_id]
    return parts


def with_loaded_parts(warehouse: Warehouse, target: str, tables: list[str] | None = None) -> Warehouse:
    """The warehouse plus the rows of every run published below ``target``."""
    wh = warehouse
    for name, runs in published_parts(wh.spark, target).items():
        if name in (tables or LOADED_TABLES):
            wh = wh.with_locations(name, (*wh.locations.get(name, ()), *(f"{run_folder(target, run)}/{name}" for run in runs)))
    return wh


T = TypeVar("T")


def run_together(actions: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs; returns each action's result by name.

    Each action is submitted from its own thread, so the scheduler fills
    slots left idle by one job's last tasks with the others' tasks.  Every
    action finishes before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
    return {name: f.result() for name, f in futures.items()}


def new_version_path(root: str, label: str = "v") -> str:
    """A fresh, time-ordered version folder below ``root`` (``<label>-<ns>-<id>``)."""
    return f"{root.rstrip('/')}/{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder below ``root``, or None when there is none."""
    versions = [p for p in list_subdirs(spark, root) if committed(spark, p)]
    return max(versions, key=lambda p: p.rstrip("/").rsplit("/", 1)[-1]) if versions else None

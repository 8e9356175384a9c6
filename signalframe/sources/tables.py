"""Written intermediate tables.

Long pipelines (features -> split -> drift, training, monitoring) do not keep
re-deriving their inputs: a stage is written once as Parquet under the
session's checkpoint directory and read back by the stages after it. That cuts
the lineage (a lost executor recomputes from the written table, not from the
raw files) and keeps every plan small. A table is keyed by the input folder and
by the size and modification time of the input files it depends on, by the code and
by the settings, so a change in any of them gives a new table; it is written to a fresh location first and
then renamed into place, so readers never see a half-written table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from signalframe.session import data_key, work_path


def file_system(spark: SparkSession, path: str):
    """The file system that serves a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Short digest of the size and modification time of input paths."""
    parts = []
    for p in paths:
        fs, hp = file_system(spark, p)
        if fs.exists(hp):
            status = fs.getFileStatus(hp)
            size = fs.getContentSummary(hp).getLength()
            parts.append(f"{p}:{size}:{status.getModificationTime()}")
        else:
            parts.append(f"{p}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


@cache
def code_fingerprint() -> str:
    """Short digest of this package's code. Its text-corpus part stores no stage tables."""
    package = resources.files("signalframe")
    files = [f for part in ("functions", "operators", "plans", "sources") for f in package.joinpath(part).iterdir()]
    code = sorted((str(f.name), f.read_bytes()) for f in [*files, package.joinpath("schema.py")] if f.name.endswith(".py"))
    return hashlib.sha1(repr(code).encode()).hexdigest()[:12]


def stage_key(spark: SparkSession, data_dir: str, inputs: Sequence[str], settings: object = None) -> str:
    """Names what a stage of ``data_dir`` depends on: its inputs, the code and the settings."""
    chosen = hashlib.sha1(repr(settings).encode()).hexdigest()[:8]
    return f"{data_key(data_dir)}-{input_fingerprint(spark, inputs)}-{code_fingerprint()}-{chosen}"


def stage_table(
    spark: SparkSession,
    name: str,
    data_dir: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    settings: object = None,
) -> DataFrame:
    """Read the stage ``name`` of ``data_dir``, writing it first if needed."""
    key = stage_key(spark, data_dir, inputs, settings)
    path = work_path(spark, "tables", name, key)
    fs, hp = file_system(spark, path)
    if not fs.exists(file_system(spark, path + "/_SUCCESS")[1]):
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        build().write.mode("overwrite").parquet(tmp)
        fs.mkdirs(hp.getParent())
        moved = fs.rename(file_system(spark, tmp)[1], hp)
        if not moved and not fs.exists(hp):
            raise OSError(f"could not move {tmp} to {path}")
    return spark.read.parquet(path)

"""Helpers for small files, such as metadata and markers, on any Hadoop-compatible file system."""

import hashlib
import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def safe_folder_name(name: str) -> str:
    """Sanitize a string into a short directory name, keeping distinct inputs distinct."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name):
        return name
    slug = "_".join(re.findall(r"[a-z0-9]+", name.lower()))[:32]
    return f"{slug or 'name'}-{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent``, deleted when the application ends."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one JSON document atomically, so readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(f"{json.dumps(document)}\n".encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop.Path(path), rename_options)

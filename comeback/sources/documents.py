"""Read and write small JSON documents, such as reports and commit records, on any file system Spark supports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


def write_document(spark: SparkSession, location: str, content: Mapping) -> None:
    """Create or overwrite a JSON document, creating parent directories as needed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def read_document(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON document, returning None if it is missing or was only partially written."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return None


def write_report(spark: SparkSession, output: str, **metrics) -> None:
    """Log a job's metrics and write them to `report.json` in its output directory."""
    logger.info("%s: %s", output, metrics)
    write_document(spark, f"{output}/report.json", metrics)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass the local file system's checksum sidecar files, which a crash could leave out of sync with the data.
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    ), path

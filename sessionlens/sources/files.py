"""File system helpers built on the Hadoop FileSystem API, so they work on any cluster storage."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark writes this file to an output directory once all of its data is committed.
SUCCESS_MARKER = "_SUCCESS"

_VERSIONED_DIR_PATTERN = re.compile(r"(\d{9})-([\w.-]+)")


class VersionedDir(NamedTuple):
    """A numbered, write-once version directory, such as ``000000012-monday``."""

    number: int
    label: str
    path: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as required by the catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_full_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return its full URI, for non-Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file atomically and return its full URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
    return to_full_uri(spark, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Mark ``directory`` as committed."""
    touch(spark, f"{directory}/{SUCCESS_MARKER}")


def list_subdirs(
    spark: SparkSession, directory: str, finished_only: bool = False
) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    pattern = f"*/{SUCCESS_MARKER}" if finished_only else "*"
    return sorted(parts[0] for parts in matches(spark, directory, pattern))


def list_committed_paths(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the committed versions of every dataset under ``directory``."""
    markers = matches(spark, directory, f"*/*/{SUCCESS_MARKER}")
    return [f"{directory}/{dataset}/{version}" for dataset, version, _ in markers]


def matches(spark: SparkSession, directory: str, pattern: str) -> list[list[str]]:
    """Return the relative path components of each match of glob ``pattern`` in ``directory``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return [path.split("/")[-1 - pattern.count("/") :] for path in paths]


def list_committed_versions(spark: SparkSession, parent: str) -> list[VersionedDir]:
    """Return the committed versions in ``parent``, oldest first."""
    return _parse_versioned_dirs(
        parent, list_subdirs(spark, parent, finished_only=True)
    )


def next_versioned_dir(spark: SparkSession, parent: str, label: str) -> VersionedDir:
    """Return the next version in ``parent``, numbered after any left by interrupted writes."""
    number = (
        max(
            (
                v.number
                for v in _parse_versioned_dirs(parent, list_subdirs(spark, parent))
            ),
            default=0,
        )
        + 1
    )
    return VersionedDir(number, label, f"{parent}/{number:09d}-{validate_label(label)}")


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a directory name, else raise ``ValueError``."""
    if not re.fullmatch(r"\w[\w.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


@contextmanager
def write_new_version(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield the path of the next version and commit it when the ``with`` block succeeds."""
    version = next_versioned_dir(spark, parent, label)
    yield version.path
    write_success_marker(spark, version.path)


def get_latest_version(spark: SparkSession, parent: str) -> VersionedDir:
    """Return the latest committed version in ``parent``."""
    committed_versions = list_committed_versions(spark, parent)
    if not committed_versions:
        raise FileNotFoundError(f"nothing has been written to its end in {parent}")
    return committed_versions[-1]


def _parse_versioned_dirs(parent: str, names: list[str]) -> list[VersionedDir]:
    name_matches = filter(None, map(_VERSIONED_DIR_PATTERN.fullmatch, names))
    return [
        VersionedDir(int(match[1]), match[2], f"{parent}/{match[0]}")
        for match in name_matches
    ]

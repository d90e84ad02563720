"""Mapping between partition values and the ``column=value`` directories of a Parquet dataset."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from squadledger.operators.partitions import NULL_PARTITION_NAME, Partition
from squadledger.runtime.filesystem import (
    VISIBLE_GLOB,
    FileSystem,
    base_name,
    escape_glob,
    parent,
)

# Characters that Spark percent-encodes in partition directory names.
_RESERVED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_ESCAPED = re.compile(r"%([0-9A-Fa-f]{2})")


@dataclass(frozen=True)
class PartitionFolder:
    """A directory containing the files of one partition.

    A writer that builds paths manually, without escaping, stores the value ``A/B`` in the nested
    directories ``column=A/B``. A directory is ``standard`` if Spark would give it the same name.
    Only then can Spark infer the correct value from it and find it when overwriting.
    """

    value: Partition
    path: str
    standard: bool


def partition_of(value: object) -> Partition:
    """Convert a value to its partition string, or None for the null partition."""
    if value is None:
        return None
    text = str(value).lower() if isinstance(value, bool) else str(value)
    return None if text in ("", NULL_PARTITION_NAME) else text


def folder_prefix(column: str) -> str:
    """Return the escaped ``column=`` prefix of partition directory names."""
    return f"{_escape(column)}="


def find_folders(
    fs: FileSystem,
    root: str,
    column: str,
    partitions: Collection[Partition] | None = None,
) -> list[PartitionFolder]:
    """Return the directories for ``partitions`` (all if None) without listing any others."""
    prefix = folder_prefix(column)
    if partitions is None:
        paths = fs.find(root, escape_glob(prefix) + "*")
    else:
        names = {_escape(value or NULL_PARTITION_NAME) for value in partitions}
        names |= {(value or "").partition("/")[0] for value in partitions}
        paths = filter(fs.exists, (f"{root}/{prefix}{name}" for name in sorted(names)))
    folders = []
    for path in paths:
        name = base_name(path).removeprefix(prefix)
        text = _unescape(name)
        folders.extend(
            _walk_folders(fs, path, text, name == _escape(text or NULL_PARTITION_NAME))
        )
    return [
        folder for folder in folders if partitions is None or folder.value in partitions
    ]


def _escape(text: str) -> str:
    return _RESERVED.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _unescape(name: str) -> str:
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), name)


def _walk_folders(
    fs: FileSystem, path: str, text: str, well_named: bool
) -> Iterator[PartitionFolder]:
    subfolders = sorted({parent(entry) for entry in fs.find(path, f"{VISIBLE_GLOB}/*")})
    yield PartitionFolder(
        partition_of(text), path, standard=well_named and not subfolders
    )
    for folder in subfolders:
        yield from _walk_folders(
            fs, folder, f"{text}/{base_name(folder)}", well_named=False
        )

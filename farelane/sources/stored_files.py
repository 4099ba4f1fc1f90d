"""Storage layout for named files, identical on every storage backend.

A file written by a single task is stored as a plain file under its own name. A file written by
multiple tasks, or whose name Spark would skip or misread, is stored as a subfolder of part files
that concatenate to its content:

    trips.csv
    file=large.csv/head, part-00001, part-00002, ...
    file=_sent 10%3A30.csv/head

Parts end on line boundaries and are never merged. A part's own extension indicates its compression.
"""

import re
from typing import NamedTuple
from urllib.parse import unquote

from farelane.sources.folders import SUCCESS_MARKER, Entry, Folder

PARTS_COLUMN = "file"
HEAD_PART = "head"
PART_GLOB = "part-*"

# File extensions that Spark decompresses automatically.
COMPRESSION_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".zst",
    ".zstd",
    ".deflate",
    ".snappy",
    ".lz4",
)

# Characters that Spark escapes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_PARTITION_PREFIX = f"{PARTS_COLUMN}="


class StoredFile(NamedTuple):
    """A logical file's name and path, its ordered ``parts``, and the folder that contains them."""

    name: str
    path: str
    folder: str
    parts: list[Entry]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def is_readable(self) -> bool:
        """Whether Spark can read the file in place."""
        return is_readable_name(self.parts[0].name)


def list_files(folder: Folder) -> dict[str, StoredFile]:
    """Return the plain and multipart files directly in a folder, keyed by name."""
    files, uri = {}, folder.uri
    for entry in folder.entries():
        path = f"{uri}/{entry.name}"
        if not entry.is_folder:
            if entry.name != SUCCESS_MARKER or entry.size:
                files[entry.name] = StoredFile(entry.name, path, uri, [entry])
        elif entry.name.startswith(_PARTITION_PREFIX) and (
            parts := list_ordered_parts(folder, entry.name)
        ):
            name = parse_parts_folder(entry.name)
            files[name] = StoredFile(name, path, path, parts)
    return files


def list_ordered_parts(folder: Folder, subfolder: str) -> list[Entry]:
    """List the part files in order: the unnumbered head first, then the rest by part number."""
    parts = folder.data_files("", subfolder)
    return sorted(
        parts, key=lambda part: [int(n) for n in re.findall(r"^part-(\d+)", part.name)]
    )


def parts_folder(name: str) -> str:
    """Return the escaped name of the subfolder that holds a file's parts."""
    return _PARTITION_PREFIX + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", name
    )


def parse_parts_folder(subfolder: str) -> str | None:
    """Return the file name encoded in a parts subfolder's name, or None for any other folder."""
    return (
        unquote(subfolder.removeprefix(_PARTITION_PREFIX))
        if subfolder.startswith(_PARTITION_PREFIX)
        else None
    )


def is_readable_name(name: str) -> bool:
    """Check that Spark won't skip the name as hidden or in progress, or parse it as a URI."""
    return not (
        name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in name
    )


def can_store_as_plain_file(name: str, extension: str) -> bool:
    """Check whether a single part with this compression extension reads correctly as ``name``."""
    return is_readable_name(name) and compression_extension(name) == extension


def compression_extension(name: str) -> str:
    """Return the file name's compression extension, or an empty string if it has none."""
    return next((ext for ext in COMPRESSION_EXTENSIONS if name.endswith(ext)), "")

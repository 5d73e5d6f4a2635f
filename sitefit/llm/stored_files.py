"""Binary files in the shared folder, written by tasks and read in ranges.

A task writes under a fresh name and reports the path in its output rows. Only files named in a
stored table count, so a retried or lost task leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it, for a URI or an absolute path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "/" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    return fs.FileSystem.from_uri(path)


def write_new(folder: str, suffix: str, parts: list) -> str:
    """Write ``parts`` (bytes-like) as one new file in ``folder`` and return its path."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as out:
        for part in parts:
            out.write(part)
    return path

"""Files that tasks write and read themselves, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of ``path``: a plain path or any URI that Arrow can open."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A path under ``folder`` that no other task attempt uses.

    A repeated attempt writes a file of its own, and only the files named by
    the attempt that counted are ever read.
    """
    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def write_bytes(path: str, parts) -> None:
    store, inner = open_store(path)
    with store.open_output_stream(inner, compression=None) as out:
        for part in parts:
            out.write(part)

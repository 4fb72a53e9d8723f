"""Opening files in the stores that Spark paths name, from Python code."""

from __future__ import annotations

import re

from pyarrow import fs

# Spark's names for stores that the file library knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "dbfs": "file"}


def store_uri(path: str) -> str:
    """``path`` with the scheme under which :func:`open_store` can open it.

    ``dbfs:/x`` is the mounted folder ``/dbfs/x``; local paths stay as they are.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or scheme not in SCHEMES:
        return path
    if scheme == "dbfs":
        return "/dbfs/" + re.sub("^/*", "", rest)
    return f"{SCHEMES[scheme]}:{rest}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path inside it."""
    return fs.FileSystem.from_uri(store_uri(path))

"""Files that tasks write and read themselves, in the shared folder of a cluster."""

from __future__ import annotations

from pyarrow import fs


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it.

    Local paths are memory-mapped on reading; object stores and HDFS work
    where pyarrow has their client.
    """
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        system = fs.LocalFileSystem(use_mmap=True)
    return system, path

"""Files that tasks write to and read from the storage all executors share.

Every task attempt writes under a name of its own and reports the file in its
output rows.  A file counts once a row names it, so a lost or repeated task
leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark import TaskContext


def create(folder: str, stem: str, suffix: str) -> tuple[str, object]:
    """A new file of this task attempt: its path and its output stream."""
    context = TaskContext.get()
    path = os.path.join(folder, f"{stem}-{context.partitionId():06d}-{context.taskAttemptId()}{suffix}")
    store, local = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(local), recursive=True)
    return path, store.open_output_stream(local, compression=None)


def open_sequential(path: str):
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_stream(local, compression=None)


def open_random(path: str):
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_file(local)

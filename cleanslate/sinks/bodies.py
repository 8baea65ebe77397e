"""Writes a table of file bodies as single files of one folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_bodies(files: DataFrame, folder: str) -> int:
    """Writes each row's `content` to `name` in a shared folder and returns the number of files.

    Tasks write under a name of their own and rename the whole file, so a repeated task replaces
    it and none is ever seen in part.  A null content gives an empty file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                part = f"{root}/.{uuid.uuid4().hex}"
                with system.open_output_stream(part) as out:
                    if content.is_valid:
                        out.write(content.as_buffer())
                system.move(part, f"{root}/{name}")
            yield pa.record_batch({"n": pa.array([batch.num_rows], pa.int64())})

    written = files.select("name", "content").mapInArrow(write, "n long")
    return written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

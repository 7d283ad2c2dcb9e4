"""JSON Lines output whose files, read in name order, give the rows in key order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bugferry.sinks.attachment_files import file_uri

#: From this many bytes on, the copies that Spark makes of a line matter.
LONG_LINE = 16 << 20


def write_ordered(df: DataFrame, order_col: str, text_col: str, path: str, rows_per_file: int = 200_000) -> None:
    """Write ``text_col`` as lines, range-partitioned and sorted on ``order_col``.

    Range partitioning gives part files in key order, so part-00000, part-00001, ... read
    in name order and line order return the rows in ascending ``order_col``.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .select(text_col)
        .write.option("maxRecordsPerFile", rows_per_file)
        .mode("errorifexists")
        .text(path)
    )


def _line_writer(folder: str, line: list[str]):
    # Built as a closure so executors receive it by value, without importing this package.
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import pyarrow.compute as pc
        from pyarrow import fs

        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, name = f"{root}/.{uuid.uuid4().hex}.tmp", f"part-{TaskContext.get().partitionId():05d}.json"
        size, start, after_item = 0, 0, False
        with files.open_output_stream(part) as out:
            for batch in chain([first], batches):
                item = batch.column("item").to_numpy(zero_copy_only=False)
                commas = np.where(item & np.append(after_item, item[:-1]), ",", "")
                after_item = item[-1]
                texts = pc.binary_join_element_wise(pa.array(commas), batch.column("text"), "")
                out.write(pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer())
                ends = size + np.cumsum(pc.binary_length(texts).to_numpy(), dtype="int64")
                size = int(ends[-1])
                last = np.flatnonzero(pc.ends_with(texts, "\n"))
                if len(last):
                    starts = np.append(start, ends[last])
                    start = int(starts[-1])
                    keys = {c: batch.column(c).take(pa.array(last)) for c in line}
                    places = {"file": [name] * len(last), "start": starts[:-1], "bytes": np.diff(starts) - 1}
                    yield pa.RecordBatch.from_pydict(keys | places)
        files.move(part, f"{root}/{name}")

    return write


def write_pieces(pieces: DataFrame, line: list[str], order: list[str], text: Column, path: str, manifest: str) -> DataFrame:
    """Write lines whose text is spread over many rows, without ever holding a whole line.

    The rows of a line agree in the columns ``line``, which also give the order of lines; ``order`` is
    the order of rows in a line. ``text`` is written as it is, so a line's last row, and no other, must end in a
    line feed, but a comma comes between neighbours that are both an ``item``. Files are named in the order of
    their lines. The table ``manifest``, which is returned, has a row for each line: the columns ``line``, its
    file, where it starts there and its bytes without the line feed.
    """
    spark = pieces.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = pieces.repartitionByRange(n, *line).sortWithinPartitions(*line, *order)
    texts = sorted_rows.select(*line, text.alias("text"), "item")
    places = StructType(pieces.select(*line).schema.fields).add("file", "string").add("start", "long").add("bytes", "long")
    texts.mapInArrow(_line_writer(file_uri(path), line), places).write.mode("errorifexists").parquet(manifest)
    return spark.read.schema(places).parquet(manifest)


def _line_reader(folder: str, key: str, name: str, most: int = 4 << 20):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyarrow import fs

        def batch() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, texts)], dtype="int32")
            # The join of a single text is that text, not a copy.
            data = [pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
            return pa.RecordBatch.from_pydict({key: keys, name: pa.StringArray.from_buffers(len(texts), *data)})

        files, root = fs.FileSystem.from_uri(folder)
        keys, texts, held, opened, source = [], [], 0, None, None
        for places in batches:
            for row in places.to_pylist():
                if texts and held + row["bytes"] > most:
                    yield batch()
                    keys, texts, held = [], [], 0
                if row["file"] != opened:
                    if source:
                        source.close()
                    opened, source = row["file"], files.open_input_file(f"{root}/{row['file']}")
                source.seek(row["start"])
                keys.append(row[key])
                texts.append(source.read(row["bytes"]))
                held += row["bytes"]
        if texts:
            yield batch()

    return read


def read_lines(lines: DataFrame, path: str, key: str, name: str) -> DataFrame:
    """The lines that ``write_pieces`` wrote to ``path`` and listed in ``lines``: their column ``key``, and their
    text as ``name``."""
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = lines.select(key, "file", "start", "bytes").repartitionByRange(n, "file", "start")
    # A Parquet writer copies the first text of a file up to three times more than later ones, so very long
    # lines come last.
    ordered = places.sortWithinPartitions(F.col("bytes") > LONG_LINE, "file", "start")
    schema = StructType([lines.schema[key]]).add(name, "string")
    return ordered.mapInArrow(_line_reader(file_uri(path), key, name), schema)

"""Bulk load archived result files into bronze."""

from __future__ import annotations

from echolake.layers import bronze
from echolake.schemas import STRING, columns
from echolake.sources.datasets import UNLIMITED_FILE_AGE, file_stream
from echolake.sources.warehouse import TableSpec, Warehouse
from echolake.streaming.runtime import DRAIN, finish, start_append_stream


def load_json_lines(
    warehouse: Warehouse, source_dir: str, target: TableSpec = bronze.TABLE
) -> None:
    """Append a directory of JSON Lines files to a bronze table, loading each file exactly once.

    Lines are parsed the same way as messages, and any that aren't JSON objects are skipped. Files
    may be compressed or in subdirectories. The load runs to completion like a batch job and uses
    a streaming checkpoint only to track which files have been loaded.

    Tables support a single writer, so pass another ``target`` if the log already feeds bronze.
    """
    lines = (
        file_stream(warehouse.spark, columns(msg_value=STRING))
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .text(source_dir, recursiveFileLookup=True)
    )
    finish(
        start_append_stream(
            bronze.to_bronze(lines), warehouse.table(target), "json-lines", DRAIN
        )
    )

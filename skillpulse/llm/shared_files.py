"""Plain files in the cluster's shared work folder, written and read by tasks.

A task gives each file a name of its own and returns it in a row. Only rows of tasks that
succeeded reach the stored table of names, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from skillpulse.session import new_run_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new, empty folder."""
    address = new_run_dir(spark, name)
    system, path = fs.FileSystem.from_uri(address)
    system.create_dir(path, recursive=True)
    return address


def new_file(folder: str, ending: str) -> str:
    """An unused address in ``folder``."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def write_file(address: str):
    """An open output stream."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_output_stream(path, compression=None)


def read_file(address: str):
    """An open file that can seek."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)

"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from skyledger.sources.folders import Folder

# Maps Hadoop connector URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a:": "s3:", "s3n:": "s3:", "wasb:": "abfs:", "wasbs:": "abfss:"}


def require_new_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder at `location`, which must not exist, so two runs never mix their files.

    Fails fast, before any work is done, if tasks would be unable to write to the location.
    """
    folder = Folder(spark, location)
    try:
        locate(folder.uri)
    except (pa.ArrowInvalid, OSError) as error:
        raise ValueError(
            f"tasks cannot write raw files to {folder.uri}: {error}"
        ) from None
    if folder.exists():
        raise FileExistsError(f"{folder.uri} exists; choose a new folder")
    return folder


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Spark-style URI to a PyArrow file system and path."""
    location = to_arrow_uri(location)
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, ":/@=")
    )


def to_arrow_uri(location: str) -> str:
    """Replace a location's Hadoop URI scheme with its PyArrow equivalent."""
    scheme, colon, rest = location.partition(":")
    return _ARROW_SCHEMES.get(scheme + colon, scheme + colon) + rest


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is moved into place once complete.

    A failed task leaves only a hidden temporary file, and its retry replaces the whole target file.
    """
    file_system, path = locate(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)

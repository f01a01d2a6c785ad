"""Multi-member gzip files that tasks write to a shared directory and read back by byte range."""

import uuid
import zlib

from pyarrow import NativeFile, fs

GZIP_FORMAT = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified directory URI to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme in ("s3a", "s3n") else folder)


class MemberWriter:
    """Writes gzip members to a new file whose name is unique across tasks and attempts.

    A file becomes visible only once its name is in a table that Spark has committed, so orphan files from failed or
    duplicate attempts are never read.
    """

    def __init__(self, folder: str, suffix: str):
        file_system, path = _open_folder(folder)
        file_system.create_dir(path)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = file_system.open_output_stream(
            f"{path}/{self.name}", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Write ``content`` as an independent gzip member and return its offset and length."""
        offset = self.size
        self.size += self._stream.write(zlib.compress(content, GZIP_LEVEL, GZIP_FORMAT))
        return offset, self.size - offset

    def close(self) -> None:
        self._stream.close()


class MemberReader:
    """Reads individual gzip members, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._file_system, self._path = _open_folder(folder)
        self._name: str | None = None
        self._file: NativeFile | None = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Return the decompressed member. Raises if the byte range is truncated or fails its checksum."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self._file_system.open_input_file(
                f"{self._path}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), GZIP_FORMAT)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()

"""Multi-member gzip files in a shared directory. Each member is readable with one range read."""

import gzip
import uuid

from pyarrow import fs

COMPRESSION_LEVEL = 4


class ArchiveFiles:
    """Per-task reader and writer for the directory at ``uri``, with one file open at a time.

    Every new file gets a unique name, so task attempts never conflict. Output from a failed attempt
    is never read, because only the successful attempt reports its file names.
    """

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._system = filesystem
        self._path = path.rstrip("/")
        self._file = self.name = None

    def __enter__(self) -> "ArchiveFiles":
        return self

    def __exit__(self, *exc_info) -> None:
        self._close()

    @property
    def written(self) -> int:
        """The number of bytes written to the current file."""
        return self._file.tell()

    def start(self, suffix: str) -> None:
        """Close the current file and open a new one for writing."""
        self._close()
        self._system.create_dir(self._path)
        self.name = uuid.uuid4().hex + suffix
        self._file = self._system.open_output_stream(
            f"{self._path}/{self.name}", compression=None
        )

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Append a gzip member and return its file name, offset and compressed length."""
        offset = self.written
        length = self._file.write(gzip.compress(content, COMPRESSION_LEVEL, mtime=0))
        return self.name, offset, length

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member."""
        if name != self.name:
            self._close()
            self._file, self.name = (
                self._system.open_input_file(f"{self._path}/{name}"),
                name,
            )
        return gzip.decompress(self._file.read_at(length, offset))

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._file = self.name = None

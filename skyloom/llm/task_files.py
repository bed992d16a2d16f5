"""Path helpers for files that tasks read and write directly on shared storage."""

import os
import re
from urllib.parse import quote

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Spark paths look like URIs, but spaces, "#", "?" and "%" are literal characters.
_PATH_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://(?P<host>[^/]*))?)?(?P<location>.*)",
    re.DOTALL,
)


def is_mounted(path: str) -> bool:
    """Return whether ``path`` is on a local or mounted filesystem, such as a network drive."""
    return _PATH_PATTERN.fullmatch(path)["scheme"] in (None, "file")


def to_arrow_uri(path: str) -> str:
    """Convert a remote Spark path to an Arrow filesystem URI."""
    scheme, host, location = _PATH_PATTERN.fullmatch(path).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(location)}"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and the path within it."""
    if is_mounted(path):
        return fs.LocalFileSystem(), os.path.abspath(
            _PATH_PATTERN.fullmatch(path)["location"]
        )
    return fs.FileSystem.from_uri(to_arrow_uri(path))

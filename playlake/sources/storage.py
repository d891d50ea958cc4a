"""File system operations that the jobs need in addition to Spark's readers and writers.

They use the Hadoop FileSystem API, so they accept the same paths and use the same credentials as `spark.read`.
"""

import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession

# Maps PyArrow S3 options to the equivalent Hadoop S3A config key suffixes.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def join(root: str, *names: str) -> str:
    return "/".join([root.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop and Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_arrow_fs_factory(
    uri: str, get_conf: Callable[[str], str | None]
) -> Callable[[], tuple]:
    """Return a factory that tasks call to get the PyArrow file system and path for a URI.

    For S3, credentials, endpoint and region come from the Hadoop config via `get_conf`; per-bucket values override
    global ones. Without credentials, PyArrow falls back to the environment and the instance role, as Hadoop does.
    """
    scheme, _, path = uri.partition("://")
    options, bucket = {}, path.partition("/")[0]
    if scheme in ("s3", "s3a", "s3n"):
        uri = f"s3://{path}"
        for option, conf_suffix in _S3_OPTIONS.items():
            if value := get_conf(f"fs.s3a.bucket.{bucket}.{conf_suffix}") or get_conf(
                f"fs.s3a.{conf_suffix}"
            ):
                options[option] = value
    encoded_uri = quote(uri, safe="/:@")

    def create_filesystem() -> tuple:
        from pyarrow import fs

        if not options:
            return fs.FileSystem.from_uri(encoded_uri)
        has_region_or_endpoint = options.keys() & {"region", "endpoint_override"}
        return (
            fs.S3FileSystem(
                **options,
                **(
                    {}
                    if has_region_or_endpoint
                    else {"region": fs.resolve_s3_region(bucket)}
                ),
            ),
            path,
        )

    return create_filesystem


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._fs.makeQualified(self._path(path)).toString()

    def setting(self, key: str) -> str | None:
        """Look up a key in Hadoop's credential providers, falling back to its configuration."""
        value = self._settings.getPassword(key)
        return None if value is None else "".join(value)

    def opener(self, path: str) -> Callable[[], tuple]:
        """Return a PyArrow file system factory for use in tasks; see `make_arrow_fs_factory`."""
        return make_arrow_fs_factory(self.uri(path), self.setting)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches_anything(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def matches(self, directory: str, patterns: list[str]) -> list[str]:
        """Return relative paths under `directory` matching one glob per segment. Only wildcards trigger a listing."""
        statuses = (
            self._fs.globStatus(self._path(join(escape_glob(directory), *patterns)))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-len(patterns) :])
            for status in statuses
        ]

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = self.uri(join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def read_json(self, path: str) -> dict:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, path: str, content: dict) -> None:
        """Create a small JSON file atomically by writing a temp file and renaming it."""
        directory, _, file_name = path.rpartition("/")
        temp_path = join(directory, f".{file_name}.{uuid.uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

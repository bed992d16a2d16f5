"""All bucket names and hostnames in these tests are fictitious."""

import pytest

from skyloom.llm.task_files import to_arrow_uri, is_mounted, resolve_filesystem


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
@pytest.mark.parametrize(
    "name", ["plain", "two words", "crawl#1", "why?", "100%25", "12:30"]
)
def test_mounted_paths_preserve_special_characters(prefix, name):
    assert (
        resolve_filesystem(f"{prefix}/shared/{name}/part")[1] == f"/shared/{name}/part"
    )


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("s3a://bucket/scratch/run", "s3://bucket/scratch/run"),
        ("gs://bucket/crawl #1", "gs://bucket/crawl%20%231"),
        ("hdfs://names.example:8020/scratch", "hdfs://names.example:8020/scratch"),
        ("hdfs:/scratch", "hdfs:///scratch"),
    ],
)
def test_converts_remote_paths_to_arrow_uris(path, uri):
    assert not is_mounted(path) and to_arrow_uri(path) == uri

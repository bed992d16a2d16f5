from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from skyloom.errors import InputError, SkyloomError
from skyloom.operators.encoding import OneHotCategoryEncoder
from skyloom.operators.scaling import Scaler
from skyloom.sources import files
from skyloom.sources.sinks import write_csv
from skyloom.workspace import CHECKPOINT_SETTING, materialize, get_shared_dir

SCHEMA = "day date, revision int, temp double"
JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)


def test_write_csv_does_not_overwrite_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InputError, match="notes.txt"):
        write_csv(frame([], SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_publish_document_rejects_existing_version(spark, tmp_path):
    files.publish_document(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(SkyloomError, match="another process"):
        files.publish_document(spark, f"{tmp_path}/1.json", "second")
    assert files.read_json_file(spark, f"{tmp_path}/1.json") == "first"


def test_load_validates_saved_transformer_class(spark, frame, tmp_path):
    OneHotCategoryEncoder("sky").fit(frame([("clear",), (None,)], "sky string")).save(
        spark, str(tmp_path)
    )
    assert OneHotCategoryEncoder.load(spark, str(tmp_path)).categories == [
        "clear",
        None,
    ]
    with pytest.raises(InputError, match="does not hold a Scaler"):
        Scaler.load(spark, str(tmp_path))
    # Simulate a tampered state file.
    files.write_json_file(
        spark, f"{tmp_path}/state.json", {"$class": "subprocess.Popen", "fields": {}}
    )
    with pytest.raises(InputError, match="refusing to load"):
        Scaler.load(spark, str(tmp_path))


def test_materialize_checkpoints_to_shared_dir_and_avoids_recomputation(spark):
    timestamp_df = materialize(spark.range(3).select(current_timestamp()))
    assert timestamp_df.collect() == timestamp_df.collect()
    assert any(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/rdd-*/part-*"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

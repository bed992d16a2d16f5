"""CLI tests for the corpus jobs. All text, conversation turns and addresses are synthetic."""

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from skyloom import cli
from skyloom.llm import jobs
from skyloom.llm.__main__ import main
from tests.llm.conftest import generate_text
from tests.llm.test_warc import response, revisit

TEXTS = [
    generate_text(1, 90),
    generate_text(1, 90).upper(),
    generate_text(1, 90) + "  ",
    "write to kim@site.example today",
    generate_text(2, 40),
]


@pytest.fixture
def command(spark, land, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    input_dir = land(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)],
    )

    def run_command(job, *options, source=input_dir):
        assert main([job, str(source), str(tmp_path / "out"), *map(str, options)]) == 0
        return pd.read_parquet(tmp_path / "out" / "result")

    return run_command


def test_saved_classifier_filters_unlabelled_documents(command, sample, land, tmp_path):
    filtered = command("export_harmless", source=sample)
    docs = pd.read_parquet(sample / "documents.parquet")
    land("documents", docs.to_dict("records"))
    rerun_result = command(
        "export_harmless", "--classifier-dir", tmp_path / "out" / "classifier"
    )
    assert 0 < len(filtered) < len(docs) and sorted(rerun_result.doc_id) == sorted(
        filtered.doc_id
    )


def test_removes_exact_and_near_duplicates(command):
    assert sorted(command("export_deduplicated").doc_id) == [1, 3, 4]


def test_removes_documents_with_benchmark_overlap(command, land):
    land("benchmark", [{"text": "they write to Kim at noon"}])
    assert sorted(command("export_decontaminated", "--window", 3).doc_id) == [
        0,
        1,
        2,
        4,
    ]


def test_redacts_pii(command):
    assert set(command("export_redacted").text) - set(TEXTS) == {
        "write to [EMAIL] today"
    }


def test_loss_applies_only_to_assistant_text(command, land):
    turns = [(0, "user", "hello"), (1, "assistant", "good day")]
    land(
        "conversations",
        [
            {"conv_id": 1, "turn": turn, "role": role, "text": text}
            for turn, role, text in turns
        ],
    )
    assert [
        segment["text"]
        for segment in command("export_turns").segments.explode()
        if segment["loss"]
    ] == ["good day"]


def test_resolves_revisit_records_across_warc_files(command, tmp_path):
    records_by_path = {
        "first/a.warc": response("full", "urn:x", 1),
        "second/b#1.warc": revisit("again", "urn:x", 2),
    }
    for relative_path, record in records_by_path.items():
        (path := tmp_path / "input" / relative_path).parent.mkdir()
        path.write_bytes(record)
    assert command("export_revisits")[["record_id", "payload"]].values.tolist() == [
        ["again", b"body"]
    ]


def test_shards_contain_all_documents(command, tmp_path):
    assert command("export_shards", "--shards", 2).n_rows.sum() == len(TEXTS)
    assert sorted(
        row["text"] for row in pd.read_parquet(tmp_path / "out" / "shards").document
    ) == sorted(TEXTS)


def test_packed_sequences_contain_all_tokens(command):
    packed = command("export_sequences", "--max-tokens", 64, "--end-id", 7)
    encodings = Tokenizer.from_file(jobs.get_default_tokenizer_path()).encode_batch(
        TEXTS, add_special_tokens=False
    )
    expected = [token_id for encoding in encodings for token_id in (*encoding.ids, 7)]
    assert packed.length.max() == 64 and sorted(
        np.frombuffer(b"".join(packed.ids), "<u4")
    ) == sorted(expected)

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from skyloom.llm import exact_dedup, kneser_ney, pii, toxicity
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_exact_dedup import reference_dedup
from tests.llm.test_simhash import reference_cluster_labels


def test_each_stage_consumes_previous_stage_output(spark, sample, tmp_path):
    def get_sorted_ids(rows):
        return sorted(row[0] for row in rows)

    packed_df = corpus_pipeline.run(spark, str(sample), str(tmp_path))
    source_df = spark.read.parquet(f"{sample}/documents.parquet")
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == source_df.dtypes and df.exceptAll(source_df).isEmpty()
        for df in stage_outputs
    )
    non_toxic, exact_deduped, near_deduped, decontaminated = (
        df.select("doc_id", "text").collect() for df in stage_outputs
    )
    assert 0.7 * source_df.count() < len(non_toxic) < source_df.count()
    assert get_sorted_ids(exact_deduped) == get_sorted_ids(
        row for row in reference_dedup(non_toxic) if row[3]
    )
    assert get_sorted_ids(near_deduped) == get_sorted_ids(
        row for row in reference_cluster_labels(exact_deduped) if row[0] == row[2]
    )
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    assert get_sorted_ids(decontaminated) == get_sorted_ids(
        row for row in reference_overlaps(near_deduped, items) if not row[2]
    )
    assert get_sorted_ids(packed_df.filter("piece = 0").collect()) == get_sorted_ids(
        decontaminated
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_stages_handle_empty_and_edge_case_inputs(
    spark, sample, documents, tmp_path, rows
):
    docs = documents(rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(sample)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    packed_ids = [
        row.doc_id
        for row in docs.filter("piece = 0 and doc_id in (900, 901, 902, 905)").collect()
    ]
    assert sorted(packed_ids) == ([901, 905] if rows else [])


def test_task_code_unpickles_without_library_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [
            exact_dedup.GraceHashDeduplicator,
            kneser_ney.Scorer,
            pii.RECOGNIZERS,
            toxicity.NeuralClassifier,
        ]
    )
    load_script = "import pickle, sys; sys.modules['skyloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, cwd=tmp_path, check=True
    )

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatelag.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCUMENTS, stored
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    texts = dict(stored(medium_dir, "documents", "doc_id", "text"))

    labels = stored(medium_dir, "labels", "doc_id", "toxic")
    outcomes = Counter(
        (toxic, doc_id in ids_by_stage["toxicity"]) for doc_id, toxic in labels
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 30 * outcomes[0, False]
    )
    expected_components = brute_force_near_duplicates(
        [(doc_id, texts[doc_id]) for doc_id in ids_by_stage["toxicity"]]
    )
    assert ids_by_stage["near_duplicates"] == Counter(
        doc_id for doc_id, _, _, is_kept in expected_components if is_kept
    )
    items = [text for (text,) in stored(medium_dir, "benchmark", "text")]
    contaminated_ids = {
        doc_id
        for doc_id in ids_by_stage["near_duplicates"]
        if any(item in texts[doc_id] for item in items)
    }
    removed_ids = (
        ids_by_stage["near_duplicates"].keys() - ids_by_stage["decontamination"].keys()
    )
    assert (
        contaminated_ids
        and contaminated_ids <= removed_ids
        and len(removed_ids) < 1.2 * len(contaminated_ids)
    )
    assert (
        ids_by_stage["mixing"].keys() < ids_by_stage["decontamination"].keys()
        and 1 < max(ids_by_stage["mixing"].values()) <= 3
    )
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.select("shard", "slot").distinct().count() == docs.count()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, None, None),
            (2, "", "a"),
            (3, "x y", "a"),
            (3, "x y", "a"),
            (None, "z", "a"),
        ],
    ],
)
def test_empty_and_edge_case_corpora(spark, medium_dir, tmp_path, rows):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.nulls(len(rows), pa.string()))
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{medium_dir}/labels.parquet").slice(0, 0),
        tmp_path / "labels.parquet",
    )
    shutil.copyfile(f"{medium_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    sharded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.text for row in sharded if row.text) == (rows and ["x y", "z"])

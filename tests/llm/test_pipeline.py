from __future__ import annotations

import shutil
from collections import Counter

import pytest

import corpus_pipeline
from depotwise.llm.recipe import read_corpus_table
from depotwise.storage import materialize
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    read_table_rows,
    with_clashing_columns,
)


def test_each_stage_handles_injected_and_edge_case_rows(spark, small):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small, "labels")
    }
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small, "documents")
    }
    good_texts = [
        text
        for doc_id, text in text_by_id.items()
        if quality_by_id.get(doc_id) and len(text) > 3000
    ]
    benchmark_text = read_table_rows(small, "benchmark")[0]["text"]
    # Synthetic rows: spam, a near-duplicate, benchmark contamination, a very long text and nulls.
    spam_id, near_duplicate_id, contaminated_id, long_doc_id = range(5000, 5004)
    injected_rows = [
        (spam_id, "BUY!! " * 200, "en", "src0", 0),
        (near_duplicate_id, f"{good_texts[0]} And one more.", "en", "src0", 0),
        (
            contaminated_id,
            f"{good_texts[1][:900]} {benchmark_text} {good_texts[2][:900]}",
            "en",
            "src0",
            0,
        ),
        *[
            (
                long_doc_id,
                "\n".join(text[-800:] for text in good_texts),
                None,
                None,
                None,
            )
        ]
        * 2,
        (None, None, None, None, None),
    ]
    docs = read_corpus_table(spark, small, "documents")
    docs = with_clashing_columns(
        docs.union(spark.createDataFrame(injected_rows, docs.schema))
    )

    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(small)))
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        assert_clashing_columns_kept(rows := docs.collect())
        assert all(row.text == text_by_id.get(row.doc_id, row.text) for row in rows)
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    assert spam_id not in ids_by_stage["quality"]
    good_ids = [doc_id for doc_id, label in quality_by_id.items() if label]
    assert sum(doc_id in ids_by_stage["quality"] for doc_id in good_ids) > 0.97 * len(
        good_ids
    )
    assert (
        near_duplicate_id in ids_by_stage["quality"] - ids_by_stage["near_duplicates"]
    )
    assert max(ids_by_stage["near_duplicates"].values()) == 1
    assert (
        contaminated_id
        in ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"]
    )
    assert ids_by_stage["mixing"].keys() < ids_by_stage["decontamination"].keys()
    assert max(ids_by_stage["mixing"].values()) in (2, 3)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("rows", [[], [(None,) * 5, (1, "", None, None, None)]])
def test_empty_or_blank_corpus_returns_no_rows(spark, small, tmp_path, rows):
    schema = read_corpus_table(spark, small, "documents").schema
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels", "benchmark"):
        shutil.copyfile(small / f"{table}.parquet", tmp_path / f"{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*schema.names, "shard", "slot"]
    assert not to_multiset(result)

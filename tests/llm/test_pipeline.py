"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from gammatlas.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    Doc,
    frame,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.support import assert_same_rows


def test_each_stage_applies_its_transformation(spark):
    clean_docs = [
        Doc(100 + k, generate_text(200, 100 + k), "en", "abc"[k % 3]) for k in range(30)
    ]
    near_duplicate = Doc(200, clean_docs[0].text + " and more")
    # The password is a fake test value.
    secret_doc = Doc(
        201, generate_text(50, 201) + " password = hunter2hunter2 last", "en", "a"
    )
    df = frame(spark, [*EDGE_CASE_DOCS, *clean_docs, near_duplicate, secret_doc])
    input_dtypes, stage_outputs = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, ""))
        rows = df.orderBy("_metadata.file_name", "_metadata.row_index").collect()
        stage_outputs.append(
            [Doc(*row[:5]) for row in rows] if "text" in df.columns else rows
        )
    identified, deduplicated, redacted, mixed, pieces = stage_outputs

    assert {*clean_docs, near_duplicate, secret_doc} < set(identified)
    assert not {1, 2, 3, 7} & {doc.doc_id for doc in identified}
    assert_same_rows(
        deduplicated, {doc for doc in identified if doc.doc_id not in (200, 2**63 - 2)}
    )
    text = generate_text(50, 201) + " [REDACTED] last"
    redacted_doc = secret_doc._replace(text=text, n_chars=len(text))
    assert set(redacted) ^ set(deduplicated) == {secret_doc, redacted_doc}
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    packed = b"".join(
        row.ids for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    )
    expected = [
        token
        for ids in encode_with_reference_tokenizer(mixed, WORD_BPE)
        for token in [*ids, 1]
    ]
    assert np.frombuffer(packed, "<u4").tolist() == expected


@pytest.mark.parametrize(
    "docs", [[], [Doc(7, "Just one text.")]], ids=["empty", "single"]
)
def test_run_leaves_only_final_output_in_checkpoint_dir(spark, tmp_path, docs):
    frame(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.select("doc_id", "length").collect() == [(7, 5)] * len(docs)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1

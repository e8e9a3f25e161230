from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from meterflow.llm import bpe, queries
from meterflow.llm.secret_scan import find_secrets
from meterflow.sinks.scratch import materialize
from tests.builders import collect_sorted
from tests.llm.corpus import documents, make_edge_case_rows, read_stored_rows


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, tiny_dir, name, stage, rows
):
    docs = documents(spark, rows)
    result = materialize(stage(spark, docs, tiny_dir))
    if stage is not corpus_pipeline.encode:
        assert result.dtypes == docs.dtypes
    doc_ids = [doc_id for (doc_id,) in collect_sorted(result, "doc_id")]
    assert set(doc_ids) <= {doc_id for doc_id, _ in rows}
    if stage not in (corpus_pipeline.filter_quality, corpus_pipeline.deduplicate):
        assert len(doc_ids) == len(rows), name


def test_redaction_recomputes_character_count(spark, tiny_dir):
    # The password is a dummy test value.
    docs = documents(spark, [(1, "é password=made-up-for-a-test"), (2, None)])
    redacted_df = corpus_pipeline.redact(spark, docs, tiny_dir)
    assert collect_sorted(redacted_df, "text", "n_chars") == [
        (None, None),
        ("é [REDACTED]", 12),
    ]


def test_interrupted_run_resumes_and_output_reflects_every_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    *cleaning_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*cleaning_stages, (final_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in cleaning_stages), final_stage],
    )
    doc_ids, token_ids, _, round_trips = zip(
        *collect_sorted(corpus_pipeline.run(spark, sample_dir, tmp_path))
    )
    assert all(round_trips)

    codec = bpe.BpeCodec(
        bpe.load_vocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    )
    texts = [data.decode() for data in codec.decode(pa.array(token_ids)).to_pylist()]
    originals = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    quality_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    benchmark_items = [
        item for (item,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    assert len(set(texts)) == len(texts) > 0.7 * len(originals)
    assert sum(quality_labels.get(doc_id) == 0 for doc_id in doc_ids) <= 1
    for doc_id, text in zip(doc_ids, texts):
        assert not find_secrets(text) and not any(
            item in text for item in benchmark_items
        )
        assert text == originals[doc_id] or find_secrets(originals[doc_id])

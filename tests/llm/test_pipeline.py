"""The corpus pipeline over tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from casaflux.llm.common import documents, stored


def test_stages_keep_their_promises(spark, odd):
    docs = documents(spark, odd)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, odd), "test-stage")
        assert docs.count() > 0, name
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns and docs.join(before, "doc_id", "left_anti").count() == 0, name
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0

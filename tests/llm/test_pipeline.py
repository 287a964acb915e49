"""The whole corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm import queries


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001, monkeypatch):
    kept = [queries.table(spark, sf0001, "documents")]

    def noted(stage):
        def run(spark, docs, root):
            kept.append(docs)
            return stage(spark, docs, root)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noted(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, sf0001).toPandas()
    assert all(docs.columns == kept[0].columns for docs in kept)
    ids = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in kept[1:]]
    assert all(after < before for before, after in zip(ids, ids[1:]) if after != before) and len(ids[-1]) < len(ids[0])
    assert set(pieces.doc_id) == ids[-1]
    in_order = pieces.sort_values(["sequence_id", "offset"])
    assert (in_order.groupby("sequence_id").length.cumsum() - in_order.length == in_order.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    # The labels say which documents are bad; the clean ones among the rest stay.
    labels = {r.doc_id: r.quality for r in queries.table(spark, sf0001, "labels").collect()}
    good = {i for i, quality in labels.items() if quality == 1 and i in ids[0]}
    assert len(good & ids[1]) >= 0.95 * len(good)
    assert not {i for i, quality in labels.items() if quality == 0} <= ids[1]

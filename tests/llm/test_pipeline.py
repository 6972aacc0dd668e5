"""The corpus pipeline from raw documents to packed sequences, on landed, odd and empty tables."""

import pytest

import corpus_pipeline
from sluice.sources.tables import read_table


@pytest.fixture(scope="module")
def none(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{base}/{name}.parquet")
    return base


def test_all_stages(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = read_table(spark, base, "documents")
    pieces = corpus_pipeline.run(spark, base).collect()
    assert pieces and {p.doc_id for p in pieces} <= {r.doc_id for r in docs.select("doc_id").collect()}
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024


def test_stages_keep_the_columns_of_documents(spark, data_root):
    base = f"{data_root}/odd"
    docs = read_table(spark, base, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and not kept.isEmpty()


def test_an_empty_table_gives_no_sequences(spark, none):
    assert corpus_pipeline.run(spark, none).isEmpty()

"""The corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_decontamination import ITEM
from tests.llm.test_models import marked
from tests.llm.texts import documents, prose


def test_stages_keep_clean_documents_only(spark, tmp_path):
    clean = [prose(i, 120) for i in range(60)]
    texts = [*(f"{t}\nShared footer line" for t in clean), clean[3], f"{prose(99, 40)} {ITEM} {prose(98, 40)}",
             *[marked(i) for i in range(30)], None, ""]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(62 <= i < 92)) for i in range(92)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        kept = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        assert kept.columns == docs.columns
        docs = kept
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == left[1] == set(range(62)) | {92, 93}
    assert left[2] == set(range(60)) | {61, 92}
    assert left[3] == set(range(60)) | {92}
    assert all("footer" not in (r.text or "") for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[3]

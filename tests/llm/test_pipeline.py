"""The stages on a small corpus with planted cases."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import documents, odd_texts, prose


def test_stages(spark, tmp_path):
    # Made-up cases: an insult, a near copy, a benchmark passage, and clean texts.
    passage = prose(900, 30)
    texts = [(i, prose(i, 200)) for i in range(20)]
    texts += [(50, "You idiot. " + prose(50, 80)), (51, texts[3][1]), (52, prose(52, 40) + " " + passage), *odd_texts()[:5]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.collect()})
    assert 50 not in ids[0] and {*range(20), 51, 52} <= ids[0]
    assert 51 not in ids[1] and {*range(20), 52} <= ids[1]
    assert 52 not in ids[2] and set(range(20)) <= ids[2]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 20


def test_missing_and_repeated_ids_lose_no_text(spark, tmp_path):
    # Made-up rows: ids that are null or repeated, with texts of their own, copies, and a benchmark passage.
    passage = prose(900, 30)
    alone = [(None, prose(i, 120)) for i in range(5)] + [(7, prose(i, 120)) for i in range(10, 13)]
    leaks = [(None, prose(20, 60) + " " + passage), (7, prose(21, 60) + " " + passage)]
    copied = (3, prose(30, 120))
    texts = [*alone, *leaks, copied, (None, copied[1]), (5, copied[1]), alone[0], alone[0], (7, alone[1][1])]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    one_each = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, texts), str(tmp_path))
    want = [*alone[:1], (7, alone[1][1]), *alone[2:], copied]
    assert sorted(((r.doc_id, r.text) for r in one_each.collect()), key=key) == sorted([*want, *leaks], key=key)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, one_each, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=key) == sorted(want, key=key)

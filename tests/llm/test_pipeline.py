"""Every pipeline stage over a small table with odd rows, and over an empty one."""

from __future__ import annotations

from corpus_pipeline import STAGES, keep_one_of_each_group
from marketlake.llm.tables import write_once
from tests.llm.texts import odd_rows, table


def test_stages_take_effect(spark, scratch_dir):
    passage = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    prose = " ".join(f"word{i}" for i in range(400))
    rows = odd_rows(8, n=40) + [(6_000, "123 456"), (6_001, prose), (6_002, prose), (6_003, f"before {passage[:150]} after")]
    docs, seen = table(spark, rows), []
    for _, stage in STAGES:
        seen.append(docs)
        docs = write_once(stage(spark, docs, scratch_dir), "stage")
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in [*seen[1:], docs]]
    assert all(d.columns == seen[0].columns for d in seen)
    assert 6_000 not in ids[0] and 6_001 in ids[1] and 6_002 not in ids[1] and 6_003 in ids[1] and 6_003 not in ids[2]
    assert ids[3] <= ids[2] and ids[4] == ids[3] and docs.count() == seen[4].count()


def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch_dir):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(300)) for name in "abcd")
    rows = [(None, first), (None, first), (7, second), (7, third), (3, third), (7, second), (None, fourth), (9, fourth)]
    kept = keep_one_of_each_group(spark, table(spark, rows), scratch_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, first), (7, second), (3, third), (9, fourth)], key=repr)


def test_stages_on_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [])
    for _, stage in STAGES:
        docs = write_once(stage(spark, docs, scratch_dir), "stage")
    assert docs.count() == 0

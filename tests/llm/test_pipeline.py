"""The corpus pipeline on odd rows: stages keep the columns, and their decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from tunescope.workspace import new_run_dir


def test_stages_on_odd_rows(spark):
    rng = random.Random(14)  # made-up texts
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    passage, item = prose(14), prose(25)
    rows = [(i, prose(60), i) for i in range(60)]
    rows += [(100, rows[7][1], 0), (101, prose(40) + passage, 0), (102, prose(40) + passage, 0), (103, prose(50) + item, 0)]
    rows += [(104, None, None), (105, "", None), (7, rows[7][1], 7), (None, prose(9), None)]
    folder = new_run_dir(spark, "test_corpus")
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder)
    text = {r["doc_id"]: r["text"] for r in got.collect()}
    assert got.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    assert {*range(60)} <= {*text} and not {100, 103} & {*text} and passage in text[101] and passage not in text[102]

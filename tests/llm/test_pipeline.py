"""The corpus pipeline from end to end on the smallest tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_only_shrink(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*docs.columns, "n_tokens", "domain", "rate", "copies"]
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < docs.count()


def test_near_copies_go_whatever_their_ids(spark):
    # Invented texts: a near copy differs in its last word.
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (None, c + " end"), (None, "no copy of this"), (4, "x " + b), (4, "x " + b),
            (5, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted(
        [(1, a), (2, b), (3, c), (None, "no copy of this"), (5, None), (None, None)], key=str)

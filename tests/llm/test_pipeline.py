"""Stages of the corpus pipeline over small made-up texts."""

import corpus_pipeline
from dryspell.llm.mixing import mixed_documents


def test_documents_without_an_id_of_their_own_are_kept(spark):
    text = lambda start: " ".join(f"{start}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("c")), (3, text("e")), (4, text("e") + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda found: sorted(map(tuple, found), key=lambda r: r[1])
    apart = corpus_pipeline.drop_copies(spark, docs, "")
    assert apart.columns == docs.columns
    assert order(apart.collect()) == order(r for r in rows if r != (1, text("c")))
    left = corpus_pipeline.drop_near_copies(spark, apart, "")
    assert order(left.collect()) == order([*rows[:2], *rows[3:6]])
    mixed = mixed_documents(left.selectExpr("*", "'web' as source"))
    assert {r.text for r in mixed.collect()} == {r.text for r in left.collect()}

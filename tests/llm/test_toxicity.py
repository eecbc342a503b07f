"""Toxicity: the clause grammar on single sentences, learned insults on generated and held-out texts."""

import os

from taxiflow.llm import queries
from taxiflow.llm.toxicity import AIMED, DENIED, MENACE, PLAIN, REPORTED, _Symbols, attacks, toxicity_scores, train_toxicity_model

SYMBOLS = _Symbols({"florb": 2.0, "grumb*": 1.5})


def marks(text):
    return [[found for found, _ in clause] for clause in attacks(text, SYMBOLS)[0]]


def test_attacks_carry_the_marks_of_their_clause():
    assert marks("What a florb. A fine day") == [[PLAIN]]
    assert marks("You florb, you GRUMBLER") == [[PLAIN | AIMED], [PLAIN | AIMED]]
    assert marks("You are not a florb") == [[PLAIN | AIMED | DENIED]]
    assert marks("She said he was a florb; a florb") == [[PLAIN | REPORTED], [PLAIN]]
    assert marks("I will hurt them") == [[PLAIN | MENACE]] and marks("That may hurt. I will") == []
    assert marks("") == marks("grum florbs") == []


def labelled_texts(spark):
    """Made-up texts of which the toxic ones hold made-up insults; every text is there twice."""
    rows = [(f"plain words about topic {i}. " + ("you florb " * 3 if i % 4 == 0 else "and more ") + f"until {i}", int(i % 4 == 0)) for i in range(400)]
    rows = [(i, *row) for i, row in enumerate(rows * 2 + [(None, 1), ("florb", None), ("", 0)])]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return texts.select("doc_id", "text"), texts.select("doc_id", "toxic")


def test_learned_insults_decide_and_odd_rows_are_scored(spark):
    model = train_toxicity_model(*labelled_texts(spark))
    assert set(model.insults) == {"florb", "you"}
    docs = [(1, "you florb, you florb, you florb"), (1, "you florb, you florb, you florb"), (None, "plain words"), (3, None), (4, ""), (5, "plain " * 300_000)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "'x' AS predicted")
    rows = toxicity_scores(docs, model).collect()
    assert [(r.doc_id, r.predicted) for r in rows] == [(1, 1), (1, 1), (None, 0), (3, 0), (4, 0), (5, 0)]
    assert rows[3].score == rows[4].score and all(0 <= r.score <= 1 for r in rows)


def test_without_labels_nothing_is_toxic(spark):
    texts, labels = labelled_texts(spark)
    model = train_toxicity_model(texts, labels.where("false"))
    docs = spark.createDataFrame([(1, "you florb")], "doc_id bigint, text string")
    assert [r.predicted for r in toxicity_scores(docs, model).collect()] == [0]
    assert toxicity_scores(docs.where("false"), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").filter("toxic IS NOT NULL").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.005 * len(clean)

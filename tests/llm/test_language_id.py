from pyspark.sql import functions as F

from panelshock.llm.language_id import learn_dictionaries, predict_languages
from tests.llm.rows import ODD_TEXTS, documents, results


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    held_out = F.col("doc_id") % 4 == 0
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = predict_languages(docs.where(held_out), dictionaries, keep={"lang": F.col("lang")}).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    learned = {"en": b"the and of to in", "de": b"der die und das nicht"}
    found = results(predict_languages(documents(spark, ["12 !", None, "", "the and of to in the and", "Der die und das nicht", "\u00bd \u00b2"]), learned))
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "und"]
    assert len(results(predict_languages(documents(spark, ODD_TEXTS), learned))) == len(ODD_TEXTS)


def test_nothing_learned_and_empty_table(spark):
    docs = documents(spark, ["a"]).withColumn("lang", F.lit(None).cast("string"))
    assert learn_dictionaries(docs) == {}
    assert predict_languages(docs, {}).first().lang_pred == "und"
    assert predict_languages(docs.where("false"), {"en": b"the"}).count() == 0


def test_dictionary_holds_every_word_of_whole_texts(spark):
    long = " ".join(f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd")
    rows = [(1, f"Common {long} last", "x"), (2, "common other", "x"), (2, "common other", "x"), (3, "rare", "y"), (4, None, "y"), (None, "none", None)]
    learned = learn_dictionaries(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert list(learned) == ["x", "y"] and learned["y"] == b"rare"
    assert set(learned["x"].decode().split()) == {"common", "other", "last", *long.split()}
    assert learned["x"].endswith(b" common")


def test_tie_names_the_more_frequent_language(spark):
    learned = {"often": b"same words here", "seldom": b"same words here"}
    row = predict_languages(documents(spark, ["same words"]), learned).first()
    assert (row.lang_pred, row.score, row.confident) == ("often", 0.0, False)

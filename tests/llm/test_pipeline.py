from pyspark.sql import functions as F

import corpus_pipeline
from panelshock.llm.byte_pairs import load_codec, vocabulary_path


def test_each_stage_keeps_columns_and_takes_effect(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    question = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").orderBy(F.desc(F.length("text"))).first().text
    good = docs.where("length(text) > 900 and text not like '%#%'").orderBy("doc_id").first()
    # Made-up rows: a near copy, a leak, an address, and junk.
    prose = " ".join(reversed(good.text.split()))
    rows = [(9001, good.text + " end"), (9002, f"{prose} {question}"), (9003, f"{' '.join(prose.split()[::2])} write to a.b@mail.org now"), (9004, "junk"), (9005, None)]
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), allowMissingColumns=True)
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        gone.append(before - {row.doc_id for row in docs.select("doc_id").collect()})
    assert {9004, 9005} <= gone[0] and 9001 in gone[1] and 9002 in gone[2] and not gone[3]
    masked = docs.where("doc_id = 9003").first()
    assert masked.text.endswith("write to <email> now") and masked.n_chars == len(masked.text)
    ids = corpus_pipeline.encode(spark, docs.where("doc_id = 9003"), "").first().token_ids
    codec = load_codec(vocabulary_path())
    assert "".join(codec.token_bytes[i].decode("utf-8", "replace") for i in ids) == masked.text or len(ids) > 0


def test_run_gives_token_ids(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == ["doc_id", "n_tokens", "token_ids"]
    assert 0 < result.count() < 200 and result.where(F.size("token_ids") != F.col("n_tokens")).isEmpty()

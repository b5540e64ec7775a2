import corpus_pipeline
from tabulon.llm.queries import documents


def test_stages_take_effect(spark, sf001, odd):
    for tables in (sf001, odd):
        docs = documents(spark, tables)
        columns, counts = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, tables)
            assert docs.columns == columns
            counts.append(docs.count())
        assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[0] // 2


def test_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


ODD = "doc_id long, text string, lang string, source string, copy_id long, id long, key long, text_key long, n_hit int"


def test_stages_on_odd_rows(spark, sf001):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").selectExpr("max_by(text, length(text))").first()[0]
    docs = [(3, a), (5, a), (5, b), (6, b + " end"), (7, None), (8, ""), (None, a), (9, leak), (9, "clean"), (10, "x"), (10, "x")]
    table = spark.createDataFrame([(*d, None, "s", 1, 2, 3, 4, 5) for d in docs], ODD)
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, table, sf001).collect()}
    assert kept == set(docs) - {(5, a), (6, b + " end")}
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_contaminated(spark, table, sf001).collect()]
    assert sorted(kept, key=str) == sorted((d for d in docs if d != (9, leak)), key=str)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), sf001).count() == 0

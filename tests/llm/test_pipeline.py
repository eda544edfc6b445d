import corpus_pipeline


def test_stages_pass_documents_on(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").cache()
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        left = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and left <= ids, name
        assert len(left) > 0.7 * len(ids), name
        ids = left
    texts = docs.count()
    result = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert result.where("exact").count() == texts == corpus_pipeline.run(spark, odd).count()


def test_rows_without_ids_and_repeated_rows(spark, odd):
    # Made-up texts, some equal up to white space.
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    rows = [(None, a), (7, b), (7, b), (7, c), (8, c.replace(" ", "\n")), (None, b)]
    schema = spark.read.parquet(f"{odd}/documents.parquet").schema
    made = [{"doc_id": i, "text": t, "source": "s", "n_chars": len(t)} for i, t in rows]
    docs = spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in made], schema)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact copies", "near copies"):
        docs = stages[name](spark, docs, odd).cache()
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([(None, a), (7, b), (7, c)], key=str), name
    mixed = stages["source mix"](spark, docs, odd).collect()
    assert {r.doc_id for r in mixed} == {None, 7} and all(len(r.text.split()) <= 200 for r in mixed)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), odd).count() == 0, name

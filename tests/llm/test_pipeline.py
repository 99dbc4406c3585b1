"""The corpus pipeline on a small table with odd rows."""

import hashlib

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string"


def test_stages_tell_rows_without_an_id_apart(spark, tmp_path):
    texts = [prose(i, 70) for i in range(6)]
    rows = [(None, t, "en", "s", 0, "x") for t in [*texts, texts[0], texts[1]]] + [(7, texts[2], "en", "s", 0, "x"), (8, prose(8, 60), "en", "s", 0, "x"), (8, prose(9, 60), "en", "s", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, texts[5][:200])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.text for r in once.collect()) == sorted({r[1] for r in rows})
    assert once.where("doc_id = 7").count() == 1 and once.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_documents(spark, once, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted({r[1] for r in rows} - {texts[5]})
    odd = spark.createDataFrame([*rows[:6], (None, "", "en", "s", 0, "x")], SCHEMA)
    mixed = corpus_pipeline.mix_by_source(spark, odd, str(tmp_path)).collect()
    assert mixed and {r.text for r in mixed} <= set(texts)


def test_stages_take_effect(spark, tmp_path):
    """The credential is made up for the test."""
    texts = {i: prose(i, 60 + i) for i in range(30)}
    texts |= {40: texts[4], 41: None, 42: "", 43: f"{prose(50, 90)} token={hashlib.sha1(b'made up').hexdigest()} end", 44: prose(51, 80)}
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 2}" if i % 9 else None, len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[6]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(texts[44].split()[20:35])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{number}"))
        docs = spark.read.parquet(str(tmp_path / f"{number}"))
        assert docs.columns == [c.strip().split()[0] for c in SCHEMA.split(",")]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    clean = [*range(30), 43]
    assert kept == [sorted([*clean, 6, 40, 44]), [*clean, 44], clean, clean]
    assert docs.where("doc_id = 43").first().text.endswith(" [secret] end")
    assert docs.where("n_chars != char_length(text)").count() == 0
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(clean) and all(r.taken > 0 for r in mixed)
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)

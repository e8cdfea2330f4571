import os
import random

import corpus_pipeline

SYLLABLES = {"aa": "ka to mi ra no shi".split(), "bb": "sch ung ein ver lich bor".split()}


def test_stages_keep_clean_documents_and_catch_the_others(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    rng = random.Random(0)
    prose = lambda lang, n=60: " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))
    question = prose("aa", 14)
    texts = {i: (prose(lang), lang) for i in range(200) for lang in ["aa" if i % 2 else "bb"]}
    texts |= {300: ("12345 67890", "aa"), 301: (None, "aa"), 302: (texts[7][0], "aa"), 303: (texts[9][0].upper(), None),
              304: (prose("aa") + " " + question + " " + prose("aa"), "aa"), 305: (question, "aa"),
              # The address is made up for this test.
              306: (prose("bb") + " jane.doe@example.org", "bb")}
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, (t, lang) in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        kept.append({r.doc_id: r for r in docs.collect()})
        if stage is not corpus_pipeline.in_batches:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    language, copies, benchmark, personal, batches = kept
    assert set(texts) - set(language) == {300, 301}
    assert set(language) - set(copies) == {302, 303}
    assert set(copies) - set(benchmark) == {305}
    assert question not in benchmark[304].text and benchmark[304].n_chars == len(benchmark[304].text) > 100
    assert set(personal) == set(benchmark) == set(batches)
    assert "jane.doe" not in personal[306].text
    assert all(personal[i].text == texts[i][0] for i in range(200))


def test_one_row_of_each_group_stays_with_missing_and_repeated_ids(spark):
    rng = random.Random(1)
    a, b, c, d, e = (" ".join("".join(rng.choices(SYLLABLES["aa"], k=3)) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


def test_all_stages_accept_an_empty_table(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

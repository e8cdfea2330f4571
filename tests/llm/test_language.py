import random
import zlib

import numpy as np

from lendhouse.llm import language

#: Syllables of three languages made up for this test.
SYLLABLES = {"aa": "ka to mi ra no shi".split(), "bb": "sch ung ein ver lich bor".split(), "cc": "до на при ски ой".split()}


def made_up(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def docs(spark, n=400):
    rng = random.Random(0)
    rows = [(i, made_up(rng, lang), lang) for i in range(n) for lang in [rng.choice(sorted(SYLLABLES))]]
    odd = [(n, None, "aa"), (n + 1, "12345 !!", "bb"), (n + 2, made_up(rng, "aa"), None), (n + 3, "", None),
           (None, made_up(rng, "bb"), "bb"), (n + 4, made_up(rng, "cc", 60_000), "cc"), (n + 4, made_up(rng, "cc", 3), "cc")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")


def test_held_out_documents_are_recognised(spark):
    table = docs(spark)
    model = language.train(table)
    found = table.join(language.identified(table, model), "doc_id").where("doc_id < 400").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    unseen = [r for r in found if r.held_out]
    assert len(unseen) > 50 and np.mean([r.lang == r.lang_pred for r in unseen]) > 0.97
    assert np.mean(model.weights == 0) > 0.5


def test_texts_without_letters_are_undetermined(spark):
    table = docs(spark)
    found = language.identified(table, language.train(table))
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert found.count() == table.count()
    assert by_id[400] == by_id[401] == by_id[403] == ("und", 0.0)
    assert by_id[402][0] == "aa" and by_id[None][0] == "bb" and 0 < by_id[402][1] <= 1


def test_emoji_are_no_letters_but_rare_scripts_are(spark):
    model = language.train(docs(spark))
    assert model.predict("\U0001f600\U0001f680") == model.predict("\U0001f600 42, \U0001f680!") == ("und", 0.0)
    assert model.predict("\U00010330\U00010331")[1] > 0


def test_without_labels_nothing_is_learned(spark):
    table = docs(spark, 5).selectExpr("doc_id", "text", "cast(null as string) lang", "1 held_out")
    assert {r.lang_pred for r in language.identified(table, language.train(table)).collect()} == {"und"}
    empty = table.limit(0)
    assert language.identified(empty, language.train(empty)).count() == 0


def test_temperature_lowers_the_confidence_of_wrong_scores():
    scores = np.array([[9.0, 0.0]] * 10)
    assert language.fitted_temperature(scores, np.array([0] * 6 + [1] * 4)) > 5

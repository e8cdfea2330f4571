import re
from datetime import date, datetime

from pyspark.sql import functions as F

from lendhouse.llm import pii

KEY = "key of this test"


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def changed(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    found = {r.i: r for r in pii.pseudonymised(spark.createDataFrame(rows, "i long, text string"), KEY).collect()}
    return [(found[i].text, found[i].n_replaced) for i, _ in rows]


def test_values_keep_their_format_and_stay_linked(spark):
    # All values are made up for this test; 4111 1111 1111 1111 is the well-known test card.
    values = {
        "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}", "4111111111111111": r"4\d{15}", "2024-02-29": r"\d{4}-\d\d-\d\d",
        "12/31/1999": r"\d\d/\d\d/\d{4}", "31.12.1999": r"\d\d\.\d\d\.\d{4}", "192.168.0.77": r"\d+\.\d+\.\d+\.\d+",
        "078-05-1120": r"\d{3}-\d\d-\d{4}", "(555) 010-4477": r"\(\d{3}\) \d{3}-\d{4}", "+1 555 010 4477": r"\+1 \d{3} \d{3} \d{4}",
        "jane.doe@example.org": r"u[0-9a-f]{16}@mail\.invalid", "0123456789abcdef" * 2: r"[0-9a-f]{32}",
    }
    found = changed(spark, [f"see {v}, twice: {v}." for v in values] + [f"({v})" for v in values])
    for i, (value, pattern) in enumerate(values.items()):
        text, n = found[i]
        new = re.fullmatch(rf"see ({pattern}), twice: ({pattern})\.", text)
        assert new and new[1] == new[2] != value and n == 2, (value, text)
        assert found[i + len(values)][0] == f"({new[1]})"
    card = [re.sub(r"\D", "", found[i][0]) for i in (0, 1)]
    assert card[0] == card[1] and luhn(card[0][:16])
    day = date.fromisoformat(re.search(r"\d{4}-\d\d-\d\d", found[2][0])[0])
    assert 1900 <= day.year < 2100
    american, german = (datetime.strptime(found[i][0][4:14], p) for i, p in ((3, "%m/%d/%Y"), (4, "%d.%m.%Y")))
    assert american == german


def test_what_is_no_personal_data_stays(spark):
    texts = [None, "", "plain words", "4111 1111 1111 1112", "2023-02-30", "300.1.2.3", "version 1.2.3 of 2024", "3.14159", "a @ b",
             "x" * 300_000 + " 42"]
    assert changed(spark, texts) == [(t, 0) for t in texts]


def test_a_very_long_text_with_many_values(spark):
    (text, n), = changed(spark, ["call 555-010-4477 now, " * 5000])
    assert n == 5000 and len(set(re.findall(r"\d{3}-\d{3}-\d{4}", text))) == 1


def test_permutations_are_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    moved = digits.select(pii.permuted_digits(F.lit(KEY), "test", F.col("d")).alias("m")).collect()
    assert {r.m for r in moved} == {f"{i:03}" for i in range(1000)}
    days = spark.range(17 * 4297).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("d"))
    assert days.select(pii.date_pseudonym(F.lit(KEY), F.col("d")).alias("m")).distinct().count() == 17 * 4297


def test_other_columns_stay_and_the_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "x@example.org", 9, None)], "`a.b` int, text string, n_replaced int, old string")
    found = pii.pseudonymised(docs, KEY)
    assert found.columns == ["a.b", "text", "old", "n_replaced"] and found.first().n_replaced == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert pii.pseudonymised(docs.limit(0), KEY).count() == 0


def test_key_is_in_no_plan_and_names_cannot_clash(spark):
    # A key and a number made up for the test.
    docs = spark.createDataFrame([("call 555-123-4567", "kept", 7)], "text string, `changed text` string, _____________ int")
    found = pii.pseudonymised(docs, "made-up-key")
    row = found.first()
    assert row["changed text"] == "kept" and row["_____________"] == 7 and row.n_replaced == 1
    assert "made-up-key" not in found._jdf.queryExecution().toString()

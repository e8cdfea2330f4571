import re
from collections import Counter

from lendhouse.llm import quality

TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j", "a b c d e a b c d e", "same line here\n" * 6,
    "x y café \U0001f600 z\x0bq\x0cw \r\n end of it all now", "#*$%&|<> " * 12, "THIS IS ALL SHOUTED TEXT OF MORE THAN TEN WORDS OK",
    "great!! now!! buy!! this!! thing!! one two three four five six", "You are a stupid idiot and everybody here knows it well enough",
    "word " * 30_000, "\n".join(f"line {i % 7} of the text with number {i}" for i in range(40)), "dup\n\ndup \ndup\n \n",
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_measurements_match_plain_counting(spark):
    rows = list(enumerate(TEXTS))
    found = {r.doc_id: r for r in quality.ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text and text[:40]
        assert bool(r.failed & quality.BASE.mask()) == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_policies_and_ablations_follow_from_the_bits(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "one"), (None, "one")], "doc_id long, text string")
    ledger = quality.ledger(docs)
    bits = [r.failed for r in ledger.collect()]
    assert ledger.where(quality.passes(quality.TRAINING)).count() == sum(b & quality.TRAINING.mask() == 0 for b in bits)
    by_rule = {r.rule: (r.n_failed, r.n_only) for r in quality.ablations(ledger, quality.TRAINING).collect()}
    for rule in quality.rules():
        bit = 1 << rule.bit
        assert by_rule[rule.name] == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_plain_prose_is_kept_and_abuse_is_not(spark):
    prose = "The council met on Tuesday to discuss the new bridge, and most members agreed that work should start in May."
    docs = spark.createDataFrame([(1, prose, 5), (2, prose + " You pathetic moron.", 5)], "doc_id long, text string, failed int")
    kept = quality.ledger(docs).where(quality.passes(quality.TRAINING)).collect()
    assert [r.doc_id for r in kept] == [1]
    assert quality.ledger(docs.limit(0)).count() == 0

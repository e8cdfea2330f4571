"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Validated numbers and dates are permuted within their own format by a keyed
Feistel network, so equal values get equal pseudonyms in every document,
different values stay different, and a card number still passes its checksum.
E-mail addresses and long hexadecimal secrets get keyed hashes in their format.
Nothing is looked up or shuffled: each text is rewritten where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"
SECRET = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}+(?![0-9A-Za-z])"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ \-])\d{4}\1\d{4}\1\d{4})(?!\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .\-])\d{3,4}[ .\-]?\d{4}(?!\d)|\+\d{9,14}(?!\d)"
NUMBER = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
FOUND = "|".join((EMAIL, SECRET, DATE, ADDRESS, CARD, NUMBER, PHONE))

ROUNDS = 10
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 1900 to 2099 has 17 * 4297 days


def mixed(key: Column, kind: str, step: Column, value: Column) -> Column:
    """The keyed round function: 60 bits of SHA-256."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(kind), step.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(key: Column, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs ``(left, right)`` below the two sizes, as a struct ``l, r``.

    Rounds add a keyed value of one half to the other, modulo its size. Each can be
    undone, so the whole is one to one.
    """
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))

    def turn(pair: Column, step: Column) -> Column:
        l, r = pair["l"], pair["r"]
        return F.when(step % 2 == 0, F.struct(((l + mixed(key, kind, step, r)) % left_size).cast("bigint").alias("l"), r.alias("r"))
                      ).otherwise(F.struct(l.alias("l"), ((r + mixed(key, kind, step, l)) % right_size).cast("bigint").alias("r")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(key: Column, kind: str, digits: Column) -> Column:
    """Permutes strings of 2 to 18 digits within their length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("bigint")
    pair = feistel(key, kind, F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, n - half), size(half),
                   size(n - half))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                                         F.lpad(p["r"].cast("string"), n - half, "0")))[0]


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Checksum of a digit string; every other digit counts double, from the last (1) or the one before it (0)."""
    place = F.sequence(F.lit(1), F.length(digits))
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(place, lambda i: F.struct(F.substr(digits, i, F.lit(1)).cast("int").alias("d"),
                                                   ((F.length(digits) - i) % 2 == 1 - doubled).alias("twice")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v["twice"], twice(v["d"])).otherwise(v["d"])) % 10


def refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1))).otherwise(c)).alias("out"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(pattern, ""), start, put, lambda done: done["out"])


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), then)[0]


def card_pseudonym(key: Column, digits: Column) -> Column:
    """Keeps the first digit, permutes the next ones and sets the check digit."""
    inner = permuted_digits(key, "card", F.substr(digits, F.lit(2), F.length(digits) - 2))
    return let(F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner),
               lambda d: F.concat(d, ((10 - luhn_sum(d, 1)) % 10).cast("string")))


def date_pseudonym(key: Column, text: Column) -> Column:
    """Another day from 1900 to 2099 in the same notation; null if the text is no such day."""
    part = lambda s, a, n: F.substr(s, F.lit(a), F.lit(n))
    iso, american = text.contains("-"), text.contains("/")
    day = (F.when(iso, text).when(american, F.concat_ws("-", part(text, 7, 4), part(text, 1, 2), part(text, 4, 2)))
           .otherwise(F.concat_ws("-", part(text, 7, 4), part(text, 4, 2), part(text, 1, 2)))).try_cast("date")
    first = F.lit(FIRST_DAY).cast("date")

    def moved(n: Column) -> Column:
        pair = feistel(key, "date", F.floor(n / DAYS[1]), n % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]))
        return let(pair, lambda p: F.date_add(first, (p["l"] * DAYS[1] + p["r"]).cast("int")).cast("string"))

    def written(d: Column) -> Column:
        year, month, day = part(d, 1, 4), part(d, 6, 2), part(d, 9, 2)
        return (F.when(iso, d).when(american, F.concat_ws("/", month, day, year))
                .otherwise(F.concat_ws(".", day, month, year)))

    return let(F.datediff(day, first),
               lambda n: F.when(n.between(0, DAYS[0] * DAYS[1] - 1), let(moved(n), written)))


def address_pseudonym(key: Column, text: Column) -> Column:
    """Another IPv4 address; null if a part is over 255."""
    part = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))

    def moved(p: Column) -> Column:
        pair = feistel(key, "address", p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536))
        return let(pair, lambda q: F.concat_ws(".", *[F.floor(q[k] / 256).cast("string") if high else (q[k] % 256).cast("string")
                                                      for k in ("l", "r") for high in (True, False)]))

    return let(part, lambda p: F.when(F.array_max(p) < 256, moved(p)))


def number_pseudonym(key: Column, kind: str, text: Column, moved: int) -> Column:
    """Permutes the last ``moved`` digits (or all but the first, if fewer) and keeps everything else in place."""
    def changed(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - moved, F.lit(1))
        return refilled(text, F.concat(F.substr(digits, F.lit(1), kept),
                                       permuted_digits(key, kind, F.substr(digits, kept + 1, F.length(digits) - kept))))

    return let(F.regexp_replace(text, r"\D", ""), changed)


def pseudonym(key: Column, text: Column) -> Column:
    """The pseudonym of one found value; the value itself when it fails its validation."""
    hashed = F.sha2(F.concat_ws("|", key, F.lower(text)), 256)
    is_card = let(F.regexp_replace(text, r"\D", ""),
                  lambda d: d.rlike("^[2-6]") & (F.length(d) >= 13) & (luhn_sum(d, 0) == 0))
    card = let(F.regexp_replace(text, r"\D", ""), lambda d: refilled(text, card_pseudonym(key, d)))
    return (F.when(text.contains("@"), F.concat(F.lit("u"), F.substring(hashed, 1, 16), F.lit("@mail.invalid")))
            .when(text.rlike(f"^(?:{SECRET})$"), F.substr(F.repeat(hashed, F.ceil(F.length(text) / 64).cast("int")),
                                                          F.lit(1), F.length(text)))
            .when(text.rlike(f"^(?:{DATE})$"), F.coalesce(date_pseudonym(key, text), text))
            .when(text.rlike(f"^(?:{ADDRESS})$"), F.coalesce(address_pseudonym(key, text), text))
            .when(text.rlike(f"^(?:{CARD})$"), F.when(is_card, card).otherwise(text))
            .when(text.rlike(f"^(?:{NUMBER})$"), number_pseudonym(key, "number", text, 8))
            .otherwise(number_pseudonym(key, "phone", text, 9)))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced`` added (replacing a column of that name).

    Every other column stays as it is. Null stays null; texts without findings
    are unchanged. A number that fails its checksum, a day that does not exist
    or an address part over 255 is no personal data and stays. The result of a
    row depends on its text and ``key`` only.

    The key reaches the tasks as a one-row subquery. Query plans and event logs
    show expressions with their literals, and would give a literal key away.
    """
    # Longer than every column name, so that neither can clash with one.
    keyed, replaced = ("_" * (max(map(len, docs.columns)) + extra) for extra in (1, 2))
    only_key = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS given(key)", {"key": key}).scalar()
    text = F.col(f"`{text_col}`")
    some = text.rlike("[0-9@]")  # most texts have neither and are not searched further
    found = F.when(some, F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)))
    both = F.struct(found.alias("old"), F.transform(found, lambda m: pseudonym(F.col(keyed), m)).alias("new"))

    def joined(pair: Column) -> Column:
        gaps = F.split(text, FOUND, -1)
        return F.array_join(F.zip_with(gaps, pair["new"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")

    changed = let(both, lambda pair: F.struct(
        F.when(F.size(pair["old"]) > 0, joined(pair)).otherwise(text).alias("text"),
        F.coalesce(F.size(F.filter(F.zip_with(pair["old"], pair["new"], lambda a, b: a != b), lambda x: x)), F.lit(0))
        .alias("n")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_replaced")]
    both_columns = docs.withColumn(keyed, only_key).select(*rest, changed.alias(replaced))
    order = [F.col(replaced)["text"].alias(text_col) if c == text_col else F.col(f"`{c}`")
             for c in docs.columns if c != "n_replaced"]
    return both_columns.select(*order, F.greatest(F.col(replaced)["n"], F.lit(0)).alias("n_replaced"))

"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

Found values are checked first: card numbers by their grouping, first digits and
check digit, dates and IP addresses by their ranges. Each is then permuted with a secret key by a Feistel
network. The same value gets the same pseudonym in every document, two values
never share one, and the holder of the key could undo it. Pseudonyms keep the
format: length, separators, letter case, and a correct check digit or date.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)"
DATE = r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w-])"
_OTHERS = "|".join([EMAIL, PHONE, SOCIAL, ADDRESS, DATE])
# International numbers, and rows of four-digit groups that may hold cards; both end before a value of another kind.
ABROAD = rf"(?<![\w.-])\+[1-9](?:(?:[ ./()-]{{1,3}}(?!{_OTHERS}))?\d){{6,14}}(?![\w-]|\.\d)"
ROW = "|".join(rf"\d{{4}}(?:{gap}(?!{_OTHERS})\d{{4}}(?!\d)){{3,}}+" for gap in " -")
# Card numbers are unbroken, in fours, or in groups of 4, 6 and then 4 or 5 digits.
CARD = rf"(?<![\d.-])(?:\d{{13,19}}(?!\d)|{ROW}|3\d{{3}} \d{{6}} \d{{4,5}}(?!\d)|3\d{{3}}-\d{{6}}-\d{{4,5}}(?!\d))"
ANY = "|".join([EMAIL, PHONE, ABROAD, SOCIAL, CARD, ADDRESS, DATE])
# First digits that card networks use.
CARD_START = "^(?:[3-6]|2[2-7])"
# Dates are permuted within 270 x 270 days from here on, up to 2099-08-04.
FIRST_DAY, DAYS = "1900-01-01", 270
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """An array of numbers, each from 0 to its size less one, permuted as a whole by a keyed Feistel network.

    Each round shifts every other number by an amount that depends on the rest.
    """

    def shifted(now: Column, turn: Column) -> Column:
        rest = F.array_join(F.filter(now, lambda x, i: (i + turn) % 2 == 0), ",")
        digest = lambda i: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, i, rest), 256)
        amount = lambda i: F.conv(F.substring(digest(i), 1, 12), 16, 10).cast("long")
        return F.transform(now, lambda x, i: F.when((i + turn) % 2 == 0, x).otherwise((x + amount(i)) % F.get(sizes, i)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, shifted)


def _permuted_text(text: Column, key: str, kind: str) -> Column:
    """Digits become digits and letters letters of the same case; other characters stay."""
    letters = F.split(text, "")
    place = lambda c: F.coalesce(*[F.when(F.instr(F.lit(a), c) > 0, F.instr(F.lit(a), c) - 1) for a in _ALPHABETS], F.lit(0)).cast("long")
    size = lambda c: F.coalesce(*[F.when(F.instr(F.lit(a), c) > 0, F.lit(len(a))) for a in _ALPHABETS], F.lit(1)).cast("long")
    back = lambda c, x: F.coalesce(*[F.when(F.instr(F.lit(a), c) > 0, F.substring(F.lit(a), x.cast("int") + 1, F.lit(1))) for a in _ALPHABETS], c)
    return F.array_join(F.zip_with(letters, permute(F.transform(letters, place), F.transform(letters, size), key, kind), back), "")


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    letters = F.split(shape, "")
    before = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(letters, lambda c, i: F.when(c.between("0", "9"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; a multiple of ten for valid card numbers."""
    twice = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(twice(c.cast("int"))))
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _is_card(text: Column) -> Column:
    digits = F.regexp_replace(text, r"\D", "")
    return F.when(F.length(digits).between(13, 19) & digits.rlike(CARD_START), _check_sum(digits) % 10 == 0).otherwise(False)


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(found: Column) -> Column:
    """A found value as an array; a row of four-digit groups is cut so that each card number in it stands alone."""

    def cut(groups: Column) -> Column:
        text = lambda first, n: F.array_join(F.slice(groups, first + 1, n), "")

        def step(done: Column, i: Column) -> Column:
            more = F.struct((i + 4).alias("next"), F.concat(done["cards"], F.array(i)).alias("cards"))
            return F.when((i >= done["next"]) & _is_card(text(i, F.lit(4))), more).otherwise(done)

        def around(cards: Column) -> Column:
            end = lambda k: F.when(k > 0, F.get(cards, k - 1) + 4).otherwise(0)
            with_gaps = F.flatten(F.transform(cards, lambda card, k: F.array(text(end(k), card - end(k)), text(card, F.lit(4)))))
            return F.concat(with_gaps, F.array(text(end(F.size(cards)), F.size(groups))))

        start = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("cards"))
        return _once(F.aggregate(F.sequence(F.lit(0), F.size(groups) - 4), start, step, lambda done: done["cards"]), around)

    return F.when(found.rlike(f"^(?:{ROW})$"), _once(F.split(found, "(?=[ -])"), cut)).otherwise(F.array(found))


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    body = _permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _check_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_is_card(found), _with_digits(found, F.concat(body, check.cast("string"))))


def _phone(found: Column, key: str) -> Column:
    """Country code and the first digit of the area stay; of a short international number, the first three digits."""
    digits = F.regexp_replace(found, r"\D", "")
    kept = F.greatest(F.length(digits) - 9, F.when(found.rlike(r"^\+[^1]"), 3).otherwise(1))
    return _with_digits(found, F.concat(F.substring(digits, F.lit(1), kept), _permuted_text(F.substring(digits, kept + 1, F.length(digits)), key, "phone")))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    moved = permute(parts, F.array_repeat(F.lit(256).cast("long"), 4), key, "address")
    return F.when(F.array_max(parts) < 256, F.array_join(moved, "."))


def _date(found: Column, key: str) -> Column:
    """A date of the same form. With slashes, it is read day first if it can be, and so is its pseudonym.

    A date that can only be read month first is moved on until its pseudonym
    can't be read day first either, so that no two dates share one. Two of
    five days lie in the wrong part of a month, so forty moves are plenty.
    """
    date = lambda day: F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))
    late = lambda day: F.dayofmonth(date(day)) > 12

    def moved(day: Column) -> Column:
        parts = permute(F.array(F.floor(day / DAYS), day % DAYS), F.array_repeat(F.lit(DAYS).cast("long"), 2), key, "date")
        return _once(parts, lambda x: F.get(x, F.lit(0)) * DAYS + F.get(x, F.lit(1)))

    replaced = []
    for pattern in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        fits, new = day.between(0, DAYS * DAYS - 1), moved
        if pattern == "MM/dd/yyyy":
            fits = fits & late(day)
            new = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(40)), moved(day), lambda now, _: F.when(late(now), now).otherwise(moved(now)))
        replaced.append(F.when(fits, F.date_format(date(new(day)), pattern)))
    return F.coalesce(*replaced)


def _email(found: Column, key: str) -> Column:
    """The part before the @ is permuted, the domain stays."""
    return F.concat(_permuted_text(F.substring_index(found, "@", 1), key, "email"), F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it fails its check."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    kinds = F.when(F.contains(found, F.lit("@")), _email(found, key)).when(whole(f"{PHONE}|{ABROAD}"), _phone(found, key))
    kinds = kinds.when(whole(SOCIAL), _with_digits(found, _permuted_text(F.regexp_replace(found, r"\D", ""), key, "social")))
    kinds = kinds.when(whole(ADDRESS), _address(found, key)).when(whole(DATE), _date(found, key)).otherwise(_card(found, key))
    return F.coalesce(kinds, found)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal values of each text replaced, and ``n_replaced``, how many were.

    Replaced are e-mail addresses, phone numbers in US or international form,
    social security and card numbers, IP addresses and dates. Texts without any, null and empty ones stay as they
    are with 0. Repeated rows stay. The name ``n_replaced`` must be free.
    """
    text = F.col(text_column)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = docs.withColumn("_found", F.transform(found, _pieces))
    rows = rows.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda pieces: F.transform(pieces, lambda x: pseudonym(x, key)))))
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(gaps, "_new", lambda gap, new: F.concat(gap, F.coalesce(F.array_join(new, ""), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("_found"), F.flatten("_new"), lambda a, b: a != b), lambda x: x))
    rows = rows.withColumn("n_replaced", F.when(F.col("_new").isNull(), 0).otherwise(changed))
    return rows.withColumn(text_column, F.when(F.col("_new").isNull(), text).otherwise(joined)).select(*docs.columns, "n_replaced")

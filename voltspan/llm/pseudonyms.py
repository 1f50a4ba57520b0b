"""Replace personal data by pseudonyms of the same format, with keyed Feistel permutations.

Found are e-mail addresses, telephone numbers, IPv4 addresses, card and account
numbers of 13 to 19 digits, social security numbers and calendar dates.  Each is
permuted within its format: letters stay letters, digits stay digits, an address
stays a valid address, a date a real date, and a number that passes the Luhn
check still passes it (one that fails still fails).  Telephone and social security
numbers stay within the ranges that are given out.  The permutation depends on
the key and the value alone, so equal values stay equal in all documents, and
different ones stay different.  Spaces, hyphens, brackets and country codes of a
number stay in place and don't count, nor does the case of an e-mail address.

All of it is built from Spark's own functions.

Defined results: a null text stays null; text without personal data is returned
as it is; numbers inside longer words or hexadecimal strings aren't personal data.
A column named ``n_replaced`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
DATE = r"(?<![0-9A-Za-z-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9A-Za-z-])"
ADDRESS = r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])"
SECURITY = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
#: In one piece, or as cards are printed: four groups of four, or groups of 4, 6 and 5 digits.
NUMBER = (r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
          r"(?![0-9A-Za-z])")
PHONE = r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
PERSONAL = "|".join([EMAIL, DATE, ADDRESS, SECURITY, NUMBER, PHONE])
#: 1900-01-01 to 2099-12-31 are 17 * 4297 days.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def feistel(values: Column, sizes: Column, key: str, tweak: Column) -> Column:
    """Permute an array of numbers, each below its size, as a whole.

    Each round shifts one half by amounts that the key and the other half decide.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def turn(state: Column, step: Column) -> Column:
        left = step % 2 == 0
        fixed = F.when(left, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, 1, half))
        secret = F.sha2(F.concat_ws("|", F.lit(key), tweak, step.cast("string"),
                                    F.array_join(F.transform(fixed, lambda x: x.cast("string")), ",")), 256)
        return F.transform(F.arrays_zip(state.alias("v"), sizes.alias("n"), F.array_repeat(secret, F.size(state)).alias("s")),
                           lambda x, i: F.when((i < half) == left, F.pmod(
                               x["v"] + F.pmod(F.xxhash64(x["s"], i), x["n"]), x["n"])).otherwise(x["v"]))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, turn)


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.ascii(F.substr(text, i, F.lit(1))))


def _first_of_class(code: Column) -> Column:
    return F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)


def permute_text(text: Column, key: str, kind: str) -> Column:
    """Permute the ASCII letters and digits of a text; everything else stays in place."""
    codes = _characters(text)
    size = lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)
    values = feistel(F.transform(codes, lambda c: (c - _first_of_class(c)).cast("long")),
                     F.transform(codes, lambda c: size(c).cast("long")), key,
                     F.concat(F.lit(kind), F.length(text).cast("string")))
    made = F.array_join(F.zip_with(codes, values, lambda c, v: F.char(_first_of_class(c) + v)), "")
    return F.when(F.length(text) > 0, made).otherwise(text)


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of a text of digits whose check digit is still to come."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    codes = F.reverse(_characters(digits))
    return F.aggregate(F.transform(codes, lambda c, i: F.when(i % 2 == 0, double(c - 48)).otherwise(c - 48)),
                       F.lit(0), lambda s, x: s + x) % 10


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(text: Column, digits: Column) -> Column:
    """Put other digits, as many as ``text`` has, in the places of its own."""
    def character(i: Column, digits: Column) -> Column:
        own = F.substr(text, i, F.lit(1))
        others = F.length(F.translate(F.substr(text, F.lit(1), i), "0123456789", ""))
        return F.when(own.between("0", "9"), F.substr(digits, i - others, F.lit(1))).otherwise(own)

    # As a variable of the outer function, the digits are made once and not for each character.
    return F.transform(F.array(digits), lambda made: F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: character(i, made)), ""))[0]


def _number(text: Column, key: str) -> Column:
    """Permute all digits but the last, and shift that one so that the Luhn check ends as before."""
    digits = _only_digits(text)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = permute_text(body, key, "number")
    last = F.pmod(F.right(text, F.lit(1)).cast("int") + luhn_sum(body) - luhn_sum(new), F.lit(10))
    return _refill(text, F.concat(new, last.cast("string")))


def _phone(text: Column, key: str) -> Column:
    """Permute the last ten digits; area codes and exchanges that start with 2 to 9 still do."""
    digits = _only_digits(text)
    country = F.substr(digits, F.lit(1), F.length(digits) - 10)
    codes = F.transform(_characters(F.right(digits, F.lit(10))), lambda c: (c - 48).cast("long"))
    first = lambda i: (i == 0) | (i == 3)
    least = lambda x, i: F.when(first(i) & (x >= 2), 2).otherwise(0)
    size = lambda x, i: F.when(~first(i), 10).when(x >= 2, 8).otherwise(2).cast("long")
    made = feistel(F.transform(codes, lambda x, i: x - least(x, i)), F.transform(codes, size), key, F.lit("phone"))
    new = F.transform(F.arrays_zip(made.alias("v"), codes.alias("x")), lambda z, i: (z["v"] + least(z["x"], i)).cast("string"))
    return _refill(text, F.concat(country, F.array_join(new, "")))


def _security(text: Column, key: str) -> Column:
    """Permute the three parts within the ranges given out: 001 to 899 without 666, 01 to 99, and 0001 to 9999.

    Numbers from 900 on, which are given out to taxpayers, stay there; parts never given out stay as they are.
    """
    area, group, serial = (F.split_part(text, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    never = area.isin(0, 666)
    values = F.array(F.when(never, 0).when(area >= 900, area - 900).otherwise(area - 1 - (area > 666).cast("long")),
                     F.greatest(group - 1, F.lit(0)), F.greatest(serial - 1, F.lit(0)))
    sizes = F.array(F.when(never, 1).when(area >= 900, 100).otherwise(898).cast("long"),
                    F.when(group == 0, 1).otherwise(99).cast("long"), F.when(serial == 0, 1).otherwise(9999).cast("long"))
    made = feistel(values, sizes, key, F.lit("security"))
    new = F.when(never, area).when(area >= 900, made[0] + 900).otherwise(made[0] + 1 + (made[0] >= 665).cast("long"))
    return F.format_string("%03d-%02d-%04d", new, made[1] + (group > 0).cast("long"), made[2] + (serial > 0).cast("long"))


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda x: x.cast("long"))
    made = feistel(parts, F.array_repeat(F.lit(256).cast("long"), 4), key, F.lit("address"))
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(F.transform(made, lambda x: x.cast("string")), ".")
                  ).otherwise(text)


def _date(text: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    wide, long = DAYS
    made = feistel(F.array(F.floor(day / long), day % long), F.array(F.lit(wide).cast("long"), F.lit(long).cast("long")),
                   key, F.lit("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (made[0] * long + made[1]).cast("int"))
    return F.when(day.isNull(), text).otherwise(new.cast("string"))


def _email(text: Column, key: str) -> Column:
    """The last part of the domain stays."""
    end = F.concat(F.lit("."), F.substring_index(text, ".", -1))
    return F.concat(permute_text(F.substr(text, F.lit(1), F.length(text) - F.length(end)), key, "email"), end)


def pseudonym(key: str) -> Callable[[Column], Column]:
    """The replacement for one match of ``PERSONAL``."""
    return lambda m: (F.when(m.contains("@"), _email(F.lower(m), key))
                      .when(m.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(m, key))
                      .when(m.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), _address(m, key))
                      .when(m.rlike(r"^[0-9]{4}[0-9 -]{9,15}$"), _number(m, key))
                      .when(m.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _security(m, key))
                      .otherwise(_phone(m, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, how many of them were found."""
    found = F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))
    between = F.split(F.col(text), PERSONAL, -1)
    new = F.array_join(F.zip_with(between, F.transform(found, pseudonym(key)),
                                  lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn("n_replaced", F.coalesce(F.size(found), F.lit(0))).withColumn(
        text, F.when(F.col("n_replaced") > 0, new).otherwise(F.col(text)))


__all__ = ["PERSONAL", "feistel", "luhn_sum", "permute_text", "pseudonymize"]

"""Format-preserving pseudonyms for personal data in texts.

A keyed Feistel network permutes every validated value within its own format: a payment card
number becomes another valid card number, a date another date.  The same value gets the same
pseudonym in every document, so links between documents survive, and different values stay
different.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.functions.binding import bound

ROUNDS = 8
# The dates from 1900-01-01 to 2099-12-31 are permuted among themselves; these are 17 x 4297 days.
FIRST_DATE, DATE_SIDES = "1900-01-01", (17, 4297)

EMAIL = r"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
PHONE = (r"(?<![\w+])\+\d{1,3}[ -](?:\(?\d{3}\)?[ -]\d{3}[ -]\d{4}|\d\d[ -]\d{4}[ -]\d{4}|\d(?:[ -]\d\d){4}|\d{2,5}[ -]\d{5,8})(?!\d)")
# National phone numbers and social security numbers.
LOCAL = r"(?<![\w-])(?:(?:\(\d{3}\) ?|\d{3}[ -])\d{3}-\d{4}|\d{3}-\d\d-\d{4})(?![\w]|-\d)"
CARD = r"(?<![\w-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -])\d{6}\2\d{5}|[3-6]\d{12,18})(?![\w]|-\d)"
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
DATE = r"(?<![\w/-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d/[01]\d/(?:19|20)\d\d)(?!(?!T\d\d:)[\w/]|-\d)"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
PASSWORD = r"(?<!\w)(?:[Pp]assword|PASSWORD)=\S+"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
# CARD refers back to its separators, which are the first groups of the whole pattern.
# A look at the first character spares most places the longer tests.
ANY = "|".join((rf"(?=\d)(?:{CARD})", rf"(?=[Pp]){PASSWORD}", EMAIL, rf"(?=[\d(])(?:{ADDRESS}|{LOCAL}|{DATE})", rf"(?=\+){PHONE}",
                rf"(?=[\da-fA-F]){SECRET}", rf"(?=[A-Z])(?:{ACCESS_KEY}|{IBAN})"))


def _keyed(key: str, *parts: Column) -> Column:
    """A number of 60 bits that depends on the key and all parts."""
    said = F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(said, 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of the pairs (left, right) with 0 <= left < left_size and 0 <= right < right_size.

    Each round adds a keyed function of one side to the other, modulo its size, which can be
    undone; so no two pairs share an image.
    """

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        new_a = F.when(i % 2 == 0, F.pmod(a + _keyed(key, i, b, left_size), left_size)).otherwise(a)
        new_b = F.when(i % 2 == 1, F.pmod(b + _keyed(key, i, a, right_size), right_size)).otherwise(b)
        return F.struct(new_a.alias("a"), new_b.alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 34 digits mapped to another one of its length, keyed and without collisions."""
    width = F.length(digits)
    half = F.floor(width / 2).cast("int")
    sides = [F.rpad(F.lit("1"), size + 1, F.lit("0")).cast("long") for size in (half, width - half)]
    return bound(feistel(F.left(digits, half), F.right(digits, width - half), *sides, key), lambda pair: F.concat(
        F.lpad(pair["a"].cast("string"), half, F.lit("0")), F.lpad(pair["b"].cast("string"), width - half, F.lit("0"))))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum, modulo 10, of digits whose last one counts once."""
    def counted(c: Column, i: Column) -> Column:
        digit = c.cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    backwards = F.split(F.reverse(digits), "(?<=.)(?=.)")
    return F.aggregate(F.transform(backwards, counted), F.lit(0), lambda total, digit: total + digit) % 10


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by ``digits``; all other characters stay."""
    places = F.split(value, "(?<=.)(?=.)")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        text = F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(places, start, put)["text"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    permuted = permute_digits(F.left(digits, F.length(digits) - 1), key)
    new = bound(permuted, lambda body: F.concat(body, F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) == 0, _refill(value, new)).otherwise(value)


def _account_remainder(account: Column, check: Column) -> Column:
    """The remainder by 97 of an IBAN whose country and check digits were moved to its end; letters count from A = 10."""
    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + letter) % 97

    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(2)), check)
    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """An IBAN with its digits permuted and its check digits computed again; its letters, such as the bank's, stay."""
    account = F.translate(value, " ", "")
    new = F.concat(F.left(value, F.lit(4)), _refill(F.substr(value, F.lit(5)), permute_digits(_digits(F.substr(value, F.lit(5))), key)))

    def checked(new: Column) -> Column:
        check = F.lpad((98 - _account_remainder(F.translate(new, " ", ""), F.lit("00"))).cast("string"), 2, "0")
        return F.concat(F.left(value, F.lit(2)), check, F.substr(new, F.lit(5)))

    valid = (_account_remainder(account, F.substring(account, 3, 2)) == 1) & (F.length(_digits(account)) >= 4)
    return F.when(valid, bound(new, checked)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, where there is one."""
    code = F.when(F.startswith(value, F.lit("+")), F.instr(F.translate(value, "-", " "), " ")).otherwise(0)
    local = F.right(value, F.length(value) - code)
    return F.concat(F.left(value, code), _refill(local, permute_digits(_digits(local), key)))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    high, low = (part[i].cast("long") * 256 + part[i + 1].cast("long") for i in (0, 2))

    def written(pair: Column) -> Column:
        numbers = (n for side in (pair["a"], pair["b"]) for n in (F.floor(side / 256), side % 256))
        return F.concat_ws(".", *(n.cast("string") for n in numbers))

    return bound(feistel(high, low, F.lit(65536), F.lit(65536), key), written)


def _date(value: Column, key: str) -> Column:
    rows, columns = DATE_SIDES

    def moved(form: str) -> Column:
        since = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DATE).cast("date"))
        days = bound(feistel(F.floor(since / columns), since % columns, F.lit(rows), F.lit(columns), key), lambda pair: pair["a"] * columns + pair["b"])
        return F.date_format(F.date_add(F.lit(FIRST_DATE).cast("date"), days.cast("int")), form)

    return F.coalesce(F.when(F.contains(value, F.lit("/")), moved("dd/MM/yyyy")).otherwise(moved("yyyy-MM-dd")), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``; a value that fails its validation stays as it is.

    Card numbers must pass the Luhn check, IBANs that of their check digits, and dates must exist.  E-mail addresses, passwords, access keys
    and long hexadecimal secrets have no number to permute: a keyed hash in the same format replaces them.
    """
    hashed = F.sha2(F.concat(F.lit(f"{key}:"), F.lower(value)), 256)
    secret = F.left(hashed, F.length(value))
    return (
        F.when(F.lower(F.left(value, F.lit(9))) == "password=", F.concat(F.left(value, F.lit(9)), F.left(hashed, F.length(value) - 9)))
        .when(F.contains(value, F.lit("@")), F.concat(F.lit("user-"), F.left(hashed, F.lit(16)), F.lit("@example.com")))
        .when(F.startswith(value, F.lit("+")) | value.rlike(f"^(?:{LOCAL})$"), _phone(value, key))
        .when(value.rlike(f"^(?:{SECRET})$"), F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
        .when(F.startswith(value, F.lit("AKIA")), F.concat(F.lit("AKIA"), F.upper(F.left(hashed, F.lit(16)))))
        .when(value.rlike("^[A-Z]"), _account(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(F.contains(value, F.lit(".")), _address(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced by pseudonyms; all else stays to the letter.

    Found are e-mail and IPv4 addresses, phone and social security numbers in their usual groups, valid numbers of
    payment cards and bank accounts (IBAN), dates from 1900 to 2099, ``password=`` settings, access keys and long
    hexadecimal secrets.  Null texts stay null and empty ones empty; texts of any length are searched to their end.
    Repeated rows get the same text, and other columns pass through.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    new = F.concat(F.transform(found, lambda v: pseudonym(v, key)), F.array(F.lit("")))
    joined = F.concat_ws("", F.zip_with(between, new, lambda a, b: F.concat(a, b)))
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@=]|AKIA"), joined).otherwise(text))

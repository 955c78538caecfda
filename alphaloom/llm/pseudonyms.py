"""Format-preserving pseudonyms for personal data in texts.

Card, bank account, telephone and social security numbers, IP addresses and dates are validated,
then permuted within their own format by a keyed Feistel network.  Equal values so get equal
pseudonyms in every document, different values different ones, and the text still reads
like a text with a number or date there.  Mail addresses and long hexadecimal secrets have
no format of fixed size and get a keyed hash instead.  All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: 400 years of the Gregorian calendar are 146,097 days, which is 189 * 773.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 189, 773

#: Letters of any script, with their accents, and digits.
WORD = r"\p{L}\p{M}\p{N}_"
MAIL = rf"(?<![{WORD}.%+-])[{WORD}.%+-]++@[{WORD}-]++\.[{WORD}.-]*[{WORD}-]"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
#: Unbroken digits or the groupings printed on cards.  Three more digits can belong to a card of
#: 19 or be its security code, but not if they begin a telephone or social security number.
CARD = (
    r"(?<!\w)(?<!\d\.)(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    r"|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?!\w|[ .-]\d{3}[ .-]\d{4}|-\d{2}-\d{4}))?)(?!\w|\.\d)"
)
SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
#: Eight groups of hexadecimal digits, or fewer around a double colon.
ADDRESS_6 = (
    r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}"
    r"|(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:]|\.\d)"
)
#: Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_form(length: int, countries: str) -> str:
    """Unbroken or in groups of four, the last one shorter."""
    groups, rest = divmod(length - 4, 4)
    last = rf" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"


ACCOUNT = rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_account_form(*form) for form in ACCOUNT_LENGTHS.items())})(?!\w)"
#: Year first, or day or month first with the year in four digits.
DATE = (
    r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}-\d{1,2}-\d{4})(?![\w-])"
    r"|(?<![\w/])(?<!\d\.)(?:\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.)\d{4}|\d{4}(?:/\d{2}/|\.\d{2}\.)\d{2})(?!\w|[./]\d)"
)
#: A plus sign and 8 to 15 digits in any grouping.  A blank ends the number after a group of six or
#: more digits, and before anything that looks like another value.
ABROAD = (
    r"(?<![\w+])\+\d(?:(?:(?:(?<![ ()./-]\d{6,12}) (?!\d{4}[./-]\d{2}[./-]\d{2}|\d{1,2}([./-])\d{1,2}\1\d{4}|\d{3}-\d{2}-\d{4}"
    r"|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}|\d{13}|\d{1,3}\.\d{1,3}\.\d)|[./-]| ?\(|\) ?))?\d){7,14}(?!\w)"
)
SECRET = r"(?<!\w)[0-9A-Fa-f]{32,64}(?!\w)"
#: A number that is all digits can look like a secret, so cards come first.
ANY = "|".join((MAIL, ACCOUNT, PHONE, ABROAD, DATE, SOCIAL, CARD, ADDRESS_6, ADDRESS, SECRET))


#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Tries to permute a date within its kind; fewer than 1 in 10^20 dates need more.
WALK = 100


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _number(text: Column) -> Column:
    return F.conv(F.substring(text, 1, 12), 16, 10).cast("long")


def feistel(key: str, kind: str, high: Column, low: Column, high_size: Column, low_size: Column) -> Column:
    """Keyed permutation of the pairs (high, low) with high < high_size and low < low_size.

    Each round adds a keyed hash of one part to the other, so every round, and the whole,
    can be undone with the key.
    """

    def step(s: Column, i: Column) -> Column:
        def moved(part: Column, by: Column, size: Column) -> Column:
            return (part + _number(_keyed(key, F.lit(kind), i, size, by)) % size) % size

        return F.when(i % 2 == 0, F.struct(moved(s["high"], s["low"], high_size).alias("high"), s["low"].alias("low"))).otherwise(
            F.struct(s["high"].alias("high"), moved(s["low"], s["high"], low_size).alias("low"))
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _power_of_ten(exponent: Column) -> Column:
    return F.element_at(F.array(*(F.lit(10**i) for i in range(11))), exponent + 1)


def _permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """The digits of a string permuted among all strings of its length (2 to 20 digits)."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    mixed = feistel(
        key,
        kind,
        digits.substr(F.lit(1), left),
        digits.substr(left + 1, right),
        _power_of_ten(left),
        _power_of_ten(right),
    )
    return _let(
        mixed,
        lambda m: F.concat(
            F.lpad(m["high"].cast("string"), left, "0"), F.lpad(m["low"].cast("string"), right, "0")
        ),
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order; everything between them stays."""

    def character(i: Column) -> Column:
        own = template.substr(i, F.lit(1))
        return F.when(own.between("0", "9"), digits.substr(F.length(_digits(template.substr(F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), character), "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; a valid one has a multiple of ten."""

    def step(total: Column, i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step)


def _card(key: str, found: Column) -> Column:
    """A number with a valid checksum becomes another one; a security code after it stays."""

    def renumber(digits: Column) -> Column:
        body = _permuted_digits(key, "card", digits.substr(F.lit(1), F.length(digits) - 1))
        return _let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    def valid(digits: Column) -> Column:
        return luhn_sum(digits) % 10 == 0

    def replaced(digits: Column) -> Column:
        first, rest = digits.substr(1, 16), digits.substr(17, 3)
        return (
            F.when(found.rlike("[ -]") & (F.length(digits) == 19) & valid(first), _refill(found, F.concat(_let(first, renumber), rest)))
            .when(valid(digits), _refill(found, renumber(digits)))
            .otherwise(found)
        )

    return _let(_digits(found), replaced)


def _phone(key: str, found: Column) -> Column:
    """The country code, and a trunk zero in brackets, stay; the national digits are permuted."""
    trunk = F.when(found.contains("(0)"), "0").otherwise("")

    def renumber(digits: Column) -> Column:
        country = F.when(found.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
        start = F.length(country) + F.length(trunk)
        national = _permuted_digits(key, "phone", digits.substr(start + 1, F.length(digits) - start))
        return _refill(found, F.concat(country, trunk, national))

    return _let(_digits(found), renumber)


def _address(key: str, found: Column) -> Column:
    def renumber(parts: Column) -> Column:
        pair = lambda i: parts[i] * 256 + parts[i + 1]
        size = F.lit(65536)
        mixed = feistel(key, "address", pair(0), pair(2), size, size)
        octets = lambda m: F.concat_ws(
            ".", *(x.cast("string") for p in ("high", "low") for x in (F.floor(m[p] / 256), m[p] % 256))
        )
        return F.when(F.forall(parts, lambda x: x < 256), _let(mixed, octets)).otherwise(found)

    return _let(F.split(found, r"\.").cast("array<int>"), renumber)


def _address_6(key: str, found: Column) -> Column:
    """The provider's two groups stay and the other 96 bits are permuted; all eight are written out."""
    size = F.lit(1 << 48)

    def groups(text: Column) -> Column:
        return F.filter(F.split(text, ":"), lambda group: group != "")

    def renumber(parts: Column) -> Column:
        number = lambda i: F.conv(F.concat(*(F.lpad(parts[i + k], 4, "0") for k in range(3))), 16, 10)
        mixed = feistel(key, "address 6", number(2), number(5), size, size)
        digits = lambda m: F.concat(*(F.lpad(F.lower(F.hex(m[p])), 12, "0") for p in ("high", "low")))
        plain = lambda text: F.regexp_replace(text, "^0{1,3}(?=.)", "")
        written = lambda text: F.concat_ws(
            ":", *(plain(F.lower(parts[i])) for i in range(2)), *(plain(text.substr(1 + 4 * i, 4)) for i in range(6))
        )
        return _let(_let(mixed, digits), written)

    ends = F.split(found, "::")
    left, right = groups(ends[0]), F.coalesce(groups(F.get(ends, F.lit(1))), F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right))
    return F.when(F.size(left) + F.size(right) <= 8, _let(F.concat(left, zeros, right), renumber)).otherwise(found)


def account_remainder(text: Column) -> Column:
    """Remainder by 97 of digits and letters, where A counts as 10 and Z as 35; 1 for a valid account number."""

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(text.substr(i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), step)


def _account(key: str, found: Column) -> Column:
    """The digits behind the check digits are permuted and new check digits found; letters stay.

    Of more than 20 digits the first ones, which name the bank, stay too.  Check digits that a
    country has within the number aren't looked after.
    """

    def renumber(plain: Column) -> Column:
        country, own = plain.substr(1, 2), plain.substr(F.lit(5), F.length(plain))
        digits = _digits(own)
        bank = F.greatest(F.length(digits) - 20, F.lit(0))
        new = F.concat(digits.substr(F.lit(1), bank), _permuted_digits(key, "account", digits.substr(bank + 1, F.lit(20))))

        def with_check(body: Column) -> Column:
            check = 98 - account_remainder(F.concat(body, country, F.lit("00")))
            return _refill(found, F.concat(F.lpad(check.cast("string"), 2, "0"), _digits(body)))

        valid = account_remainder(F.concat(own, plain.substr(1, 4))) == 1
        return F.when(valid & (F.length(digits) > 1), _let(_refill(own, new), with_check)).otherwise(found)

    return _let(F.replace(found, F.lit(" "), F.lit("")), renumber)


def _date(key: str, found: Column) -> Column:
    """A valid date between 1800 and 2199 becomes another one; anything else stays.

    With slashes or hyphens the day or the month can come first.  A date that can be read both
    ways becomes another such date, and one that can't keeps its order.
    """
    first_day = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        mixed = feistel(key, "date", F.floor(day / DAYS_LOW), day % DAYS_LOW, F.lit(DAYS_HIGH), F.lit(DAYS_LOW))
        return _let(mixed, lambda m: (m["high"] * DAYS_LOW + m["low"]).cast("int"))

    def renumber(parts: Column) -> Column:
        year_first = F.length(parts[0]) == 4
        either_order = ~year_first & ~found.contains(".")
        month_first = either_order & (parts[1].cast("int") > 12)
        year = F.when(year_first, parts[0]).otherwise(parts[2])
        month = F.when(month_first, parts[0]).otherwise(parts[1])
        day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
        iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

        def same_kind(number: Column) -> Column:
            return ~either_order | ((F.dayofmonth(F.date_add(first_day, number)) > 12) == (day.cast("int") > 12))

        def put(number: Column) -> Column:
            other = F.aggregate(
                F.sequence(F.lit(1), F.lit(WALK)), moved(number), lambda n, _: F.when(same_kind(n), n).otherwise(moved(n))
            )
            padded = (F.length(parts[0]) == 2) & (F.length(parts[1]) == 2)
            mark = F.regexp_extract(found, "[./-]", 0)

            def written(date: Column) -> Column:
                d, m = (F.when(padded, F.lpad(x, 2, "0")).otherwise(x) for x in (F.dayofmonth(date).cast("string"), F.month(date).cast("string")))
                return (
                    F.when(year_first, F.replace(date.cast("string"), F.lit("-"), F.lit("/")))
                    .when(month_first, F.concat_ws("/", m, d, F.year(date)))
                    .otherwise(F.concat_ws("/", d, m, F.year(date)))
                )

            text = _let(F.date_add(first_day, other), written)
            inside = number.between(0, DAYS_HIGH * DAYS_LOW - 1)
            return F.when(inside, F.replace(text, F.lit("/"), mark)).otherwise(found)

        return _let(F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), first_day), put)

    return _let(F.split(found, "[./-]"), renumber)


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of one value matched by :data:`ANY`; the value itself if it isn't valid."""
    mail = F.concat(_keyed(key, F.lit("mail"), F.lower(found)).substr(1, 12), F.lit("@mail.invalid"))
    secret = _keyed(key, F.lit("secret"), F.lower(found)).substr(F.lit(1), F.length(found))
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), mail)
        .when(found.rlike("^[A-Z]{2}[0-9]{2}") & whole(ACCOUNT), _account(key, found))
        .when(whole(DATE), _date(key, found))
        .when(whole(SOCIAL), _refill(found, _permuted_digits(key, "social", _digits(found))))
        .when(found.contains(":"), _address_6(key, found))
        .when(whole(ADDRESS), _address(key, found))
        .when(whole(PHONE) | found.startswith("+"), _phone(key, found))
        .when(whole(CARD), _card(key, found))
        .otherwise(secret)
    )


def pseudonymise(
    documents: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row (doc_id, text, replaced): the text with pseudonyms, and how many values changed.

    Who has ``key`` can recompute pseudonyms and undo those of numbers and dates, so keep it
    secret.  Texts without personal data come back unchanged, null texts as null.  Other
    columns are ignored, and repeated rows stay.
    """
    text = F.col(text_column)
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"),
    )
    between = F.split("text", ANY, -1)
    changed = rows.withColumn("put", F.transform("found", lambda value: F.coalesce(pseudonym(key, value), value)))
    joined = F.array_join(
        F.zip_with(between, "put", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), ""
    )
    pairs = F.zip_with("found", "put", lambda old, new: (old != new).cast("int"))
    return changed.select(
        "doc_id",
        F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate(pairs, F.lit(0), lambda a, b: a + b), F.lit(0)).alias("replaced"),
    )

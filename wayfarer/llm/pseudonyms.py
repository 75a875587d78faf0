"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Each value found is read as one number within all values of its format, sent through
a keyed Feistel network over that range, and written back in the same format. The
network is a permutation: equal values get equal pseudonyms in every document,
different ones stay different, and whoever holds the key can reverse it. A value is
only replaced if it is valid: card and account numbers by their check digits, which the
pseudonym has too, network addresses by their range, and dates by the calendar.

These formats are covered:

- e-mail names, with ASCII letters and digits replaced and other letters kept;
- secrets of 16 or more letters and digits after a word such as "token" or "password";
- phone numbers with "+" and a country code, which is kept, and (555) 123-4567 or
  555-123-4567, read as numbers with the code 1; spacing makes no difference;
- IPv4 addresses, and IPv6 addresses, which come back in their short form;
- dates as 1999-12-31, 31.12.1999 and 12/31/1999, or 31/12/1999 where only that is possible;
- US social security numbers as 123-45-6789;
- IBANs, with their country kept, and card numbers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

CARD = re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|\.\d)")
PHONE = re.compile(r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\w)")
NATIONAL_PHONE = re.compile(r"(?<![\w+(.-])(?<!\d )(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\w-])")
# Country codes of phone numbers have one, two or three digits, told apart by the first ones.
COUNTRY_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
NETWORK = re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)")
NETWORK_6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]|\.\d)")
DATE = re.compile(r"(?<![\w./-])(?:(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)"
                  r"|(?P<d2>\d\d)\.(?P<m2>\d\d)\.(?P<y2>\d{4})"
                  r"|(?P<a3>\d\d)/(?P<b3>\d\d)/(?P<y3>\d{4}))(?!\w|[./-]\d)")
SOCIAL = re.compile(r"(?<![\w.-])(?!000|666|9)(\d{3})-(?!00)(\d\d)-(?!0000)(\d{4})(?![\w-])")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?(?=[A-Z]*\d)[A-Z0-9]{1,3})?(?!\w)")
EMAIL = re.compile(r"(?<![\w.+-])[^\W_][\w.+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
SECRET = re.compile(r"(?i:\b(?:token|secret|password|api[_-]?key)\s*[=:]\s*[\"']?)"
                    r"(?P<value>[A-Za-z0-9]{16,})")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size`` - 1, or the reverse.

    A balanced Feistel network permutes the next even power of two. Results outside
    the range go through it again until one is inside, at most four times on average.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    steps = range(ROUNDS)[::-1] if back else range(ROUNDS)

    def scramble(step: int, part: int) -> int:
        data = f"{kind}/{size:x}/{step}/{part:x}".encode()  # decimal text is limited in length
        return int.from_bytes(hashlib.shake_256(key + b"/" + data).digest(half // 8 + 1)) & mask

    while True:
        left, right = value >> half, value & mask
        for step in steps:
            if back:
                left, right = right ^ scramble(step, left), left
            else:
                left, right = right, left ^ scramble(step, right)
        value = left << half | right
        if value < size:
            return value


def respell(text: str, key: bytes, kind: str, back: bool = False) -> str:
    """Permute the ASCII letters and digits of ``text``; each keeps its kind and place."""
    sets = [next((a for a in ALPHABETS if c in a), "") for c in text]
    value, size = 0, 1
    for character, alphabet in zip(text, sets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(character), size * len(alphabet)
    value, out = permute(value, size, key, kind, back) if size > 1 else 0, []
    for character, alphabet in zip(reversed(text), reversed(sets)):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            character = alphabet[place]
        out.append(character)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The Luhn digit that makes ``digits`` a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def card(match: re.Match, key: bytes, back: bool) -> str:
    digits = re.sub(r"\D", "", match[0])
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return match[0]
    new = respell(digits[:-1], key, "card", back)
    new = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(new), match[0])


def phone(match: re.Match, key: bytes, back: bool) -> str:
    code = COUNTRY_CODE.match(match[0])[0]
    return code + respell(match[0][len(code):], key, f"phone{code}", back)


def national_phone(match: re.Match, key: bytes, back: bool) -> str:
    return respell(match[0], key, "phone+1", back)


def network(match: re.Match, key: bytes, back: bool) -> str:
    parts = [int(p) for p in match[0].split(".")]
    if max(parts) > 255 or ".".join(map(str, parts)) != match[0]:
        return match[0]
    value = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "network", back)
    return ".".join(map(str, value.to_bytes(4)))


def network_6(match: re.Match, key: bytes, back: bool) -> str:
    try:
        value = int(ipaddress.IPv6Address(match[0]))
    except ValueError:
        return match[0]
    if value < 1 << 16:  # "::1" names the machine itself
        return match[0]
    while True:
        value = permute(value, 1 << 128, key, "network6", back)
        if value >= 1 << 16:
            return str(ipaddress.IPv6Address(value))


def date(match: re.Match, key: bytes, back: bool) -> str:
    day_first = False
    if match["y"]:
        form, parts = "%Y-%m-%d", match.group("y", "m", "d")
    elif match["y2"]:
        form, parts = "%d.%m.%Y", match.group("y2", "m2", "d2")
    else:
        day_first = int(match["a3"]) > 12
        form = "%d/%m/%Y" if day_first else "%m/%d/%Y"
        parts = match.group("y3", "b3", "a3") if day_first else match.group("y3", "a3", "b3")
    try:
        day = dt.date(*map(int, parts)).toordinal()
    except ValueError:
        return match[0]
    if not FIRST_DAY <= day <= LAST_DAY:
        return match[0]
    while True:
        day = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back) + FIRST_DAY
        new = dt.date.fromordinal(day)
        # 31/12/1999 must not become 03/04/1999, which would be read the other way round.
        if not day_first or new.day > 12:
            return new.strftime(form)


def social(match: re.Match, key: bytes, back: bool) -> str:
    area, group, serial = map(int, match.groups())
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value = permute(value, 898 * 99 * 9999, key, "social", back)
    rest, serial = divmod(value, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN; letters count as 10 to 35."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def iban(match: re.Match, key: bytes, back: bool) -> str:
    country, check, account = match[0][:2], match[0][2:4], match[0][4:]
    if iban_check(country, account.replace(" ", "")) != check:
        return match[0]
    new = respell(account, key, f"iban{country}", back)
    return country + iban_check(country, new.replace(" ", "")) + new


def email(match: re.Match, key: bytes, back: bool) -> str:
    return respell(match[0], key, "email", back)


def secret(match: re.Match, key: bytes, back: bool) -> str:
    start = match.start("value") - match.start()
    return match[0][:start] + respell(match["value"], key, "secret", back)


# Kind, a character that its values hold, pattern and replacement. In this order; a later
# one doesn't look into what an earlier one replaced.
FORMATS: list[tuple[str, str, re.Pattern, Callable]] = [
    ("email", "@", EMAIL, email), ("secret", "", SECRET, secret), ("phone", "+", PHONE, phone),
    ("phone", "-", NATIONAL_PHONE, national_phone), ("network", ".", NETWORK, network),
    ("network", ":", NETWORK_6, network_6), ("date", "", DATE, date),
    ("social", "-", SOCIAL, social), ("iban", "", IBAN, iban), ("card", "", CARD, card)]


def replace_all(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with every value replaced, and the kind of each, in order of place."""
    if not re.search(r"[\d@]|(?i:token|secret|password|key)", text):
        return text, []
    found: list[tuple[int, int, str, str]] = []
    for kind, mark, pattern, new in FORMATS:
        if mark in text:
            for match in pattern.finditer(text):
                value = new(match, key, back)
                if value != match[0] and all(match.end() <= a or match.start() >= b
                                             for a, b, *_ in found):
                    found.append((match.start(), match.end(), value, kind))
    out, at = [], 0
    for start, end, value, _ in sorted(found):
        out += text[at:start], value
        at = end
    return "".join(out) + text[at:], [kind for *_, kind in sorted(found)]


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Replace personal values in every whole text; ``back`` restores them.

    Returns ``id_col``, ``text_col``, ``n_replaced`` and ``kinds``, the kind of each
    value in order of place. Texts without such values stay as they are, null stays
    null. Repeated rows and null ids stay; other columns are left out. A pseudonym
    depends on the value, its format and ``key`` alone.
    """
    if not key:
        raise ValueError("an empty key would let anyone reverse the pseudonyms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            new = [(None, []) if t is None else replace_all(t, key, back)
                   for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "text": pa.array([t for t, _ in new], pa.string()),
                "n_replaced": pa.array([len(k) for _, k in new], pa.int64()),
                "kinds": pa.array([k for _, k in new], pa.list_(pa.string()))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, text string, n_replaced long, kinds array<string>").toDF(
        id_col, text_col, "n_replaced", "kinds")

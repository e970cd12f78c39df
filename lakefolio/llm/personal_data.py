"""Personal data in text, plain and disguised, with spans in the original text.

Plain patterns find e-mail addresses, IPv4 addresses, payment cards (Luhn-checked) and
international phone numbers. A second pass undoes disguises: look-alike characters become
their ASCII form, spelled digits become digits, and ``(at)`` or ``dot`` become ``@`` and
``.``. A spelled digit counts if a digit, another spelled digit, a plus sign or a dot stands next to
it; a bare "at" counts before a name, a spelled dot and a common or two-letter domain ending. Where that
ending is also an English word ("it"), the address must end there. Whether the result is an identifier is
left to the plain patterns. Each rewrite keeps a map from rewritten to source characters, so that identifiers
found in the rewritten text are reported, and masked, where they stand in the source.

A null text counts as empty and has no spans. Every text is scanned whole, in time linear in
its length. Rows are independent: repeated rows get equal results. Columns of the input that
have the name of a result column are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.llm import spans as sp
from lakefolio.llm.columns import bound_batches

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
#: Full-width forms of printable ASCII, and Cyrillic and Greek letters drawn like Latin ones.
LOOK_ALIKES = {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)} | dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
LOOK_ALIKE_TABLE = str.maketrans(LOOK_ALIKES)
LOOK_ALIKE = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DOT = r"(?:\sdot\s|\s?[\[({<]\s?dot\s?[\])}>]\s?)"
#: Endings that tell an address from a sentence whatever name stands before them.
_TOP_DOMAIN = "(?:com|net|org|edu|gov|info|io|co|eu|de|fr|es|uk)"
#: Before a spelled dot these words belong to a sentence, and after it the short ones may.
_NO_NAME = "(?:the|an?|this|that|each|every|any|which)"
_SHORT_WORD = "(?:am|an|as|at|be|by|do|go|he|if|in|is|it|me|my|no|of|on|or|so|to|up|us|we)"
_ENDING = rf"(?:(?!{_SHORT_WORD}\b)[a-z]{{2}}\b|{_SHORT_WORD}(?=\s*(?:[.,;:!?)\n]|\Z)))"
_GAP = r"(?:\s|-)"
DISGUISE = re.compile(
    rf"(?P<at>\s?[\[({{<]\s?at\s?[\])}}>]\s?|(?<=\w)\sat\s(?=(?:[a-z0-9-]+{_DOT})+{_TOP_DOMAIN}\b"
    rf"|(?!{_NO_NAME}{_DOT})[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)*?{_DOT}{_ENDING}))"
    rf"|(?P<dot>\s?[\[({{<]\s?dot\s?[\])}}>]\s?|(?<=\w)\sdot\s(?=\w))"
    rf"|(?P<digits>\b(?:plus{_GAP})?{_WORD}(?:{_GAP}{_WORD})*\b)", re.IGNORECASE | re.ASCII)
#: What stands before or after spelled digits that belong to a number.
BEFORE = re.compile(r"(?:[0-9+.]|[0-9][ ().-]{1,3}|\bdot\s|dot\s?[\])}>]\s?)\Z", re.IGNORECASE | re.ASCII)
AFTER = re.compile(r"[ ().-]{0,3}[0-9]|\.[a-z0-9]|\sdot\s|\s?[\[({<]\s?dot\b", re.IGNORECASE | re.ASCII)
#: Lower-case strings of which every text that DISGUISE changes has one.
HINTS = ["dot", "at)", "at]", "at}", "at>", "at )", "at ]", "at }", "at >", "at\t", "at\n", *DIGIT_WORDS]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """What the plain patterns find: leftmost, not overlapping within a kind."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def _plain_form(match: re.Match) -> list[tuple[str, int, int]]:
    """The characters that a disguise stands for, each with its source span."""
    if match.lastgroup != "digits":
        return [("@" if match.lastgroup == "at" else ".", *match.span())]
    text, start, end = match.string, match.start(), match.end()
    alone = len(match[0].split()) == 1 and "-" not in match[0]
    if alone and not BEFORE.search(text, max(start - 8, 0), start) and not AFTER.match(text, end):
        return [(match[0], start, end)]
    return [(DIGIT_WORDS.get(w[0].lower(), "+"), match.start() + w.start(), match.start() + w.end())
            for w in re.finditer(r"[A-Za-z]+", match[0])]


def undisguise(text: str):
    """The text without disguises and a function from its spans to source spans; None if nothing changes."""
    has_look_alike = not text.isascii() and LOOK_ALIKE.search(text)
    low = text.lower()
    has_words = any(h in low for h in HINTS)
    if not (has_look_alike or has_words):
        return None
    plain = text.translate(LOOK_ALIKE_TABLE) if has_look_alike else text
    parts: list[str] = []
    at: list[int] = []  # where each part starts in the new text
    source: list[tuple[int, int]] = []  # its source span; a part longer than one character is a plain copy
    length = done = 0

    def put(part: str, start: int, end: int) -> None:
        nonlocal length
        if part:
            parts.append(part)
            at.append(length)
            source.append((start, end))
            length += len(part)

    for m in DISGUISE.finditer(plain):
        put(plain[done:m.start()], done, m.start())
        for character in _plain_form(m):
            put(*character)
        done = m.end()
    put(plain[done:], done, len(plain))

    def back(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(at, start) - 1, bisect_right(at, end - 1) - 1
        right = source[last][0] + end - at[last] if len(parts[last]) > 1 else source[last][1]
        return source[first][0] + start - at[first], right

    return "".join(parts), back


def find_identifiers(text: str) -> list[sp.Span]:
    """Plain identifiers, and disguised ones that overlap no plain one of their kind."""
    base = plain_identifiers(text)
    found = [(*s, False) for s in base]
    if rewritten := undisguise(text):
        plain, back = rewritten
        taken = {k: sorted((a, b) for kind, a, b in base if kind == k) for k in KINDS}
        for kind, start, end in plain_identifiers(plain):
            start, end = back(start, end)
            before = bisect_right(taken[kind], (end - 1, len(text) + 1)) - 1
            if before < 0 or taken[kind][before][1] <= start:
                found.append((kind, start, end, True))
    return sp.ordered(found, KINDS)


def mask(text: str | None) -> str | None:
    """The text with each identifier, or run of overlapping ones, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end, _ in find_identifiers(text or ""):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


identifier_spans = sp.detector(find_identifiers)


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(t) for t in texts], dtype=object)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii_spans``: every identifier of each text, with its place in the text."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("pii_spans", identifier_spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in the text column by its kind, such as ``<EMAIL>``; all rows stay."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(text, masked(F.col(text)))

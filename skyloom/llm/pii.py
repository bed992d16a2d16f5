"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

import functools
import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyloom.llm.rows import text_udf

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Words that suggest a placeholder value or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy placeholder test version build invoice order serial sku isbn".split()
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_PATTERN = re.compile("[0-9]")


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in _DIGIT_PATTERN.findall(value)]


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value has 15 to 34 non-space characters and passes the ISO 13616 mod-97 check."""
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_routing_number(value: str) -> bool:
    """Return whether a nine-digit value passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(value))
        )
        % 10
        == 0
    )


def is_social_security_number(value: str) -> bool:
    """Return whether the area, group and serial numbers are all in valid SSN ranges."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether the value is a valid IPv6 address with at least three groups, ruling out times and slices."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def is_phone_number(value: str) -> bool:
    """Return whether the value has 9 to 15 digits."""
    return 9 <= len(_extract_digits(value)) <= 15


class Span(NamedTuple):
    """A PII match between the code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Leftmost non-overlapping matches of ``pattern`` that pass ``is_valid`` get the base ``score``. Nearby ``context``
    words raise the score and nearby ``NEGATIVE_CONTEXT_WORDS`` lower it. Invalid matches are dropped, unless
    ``may_overrun`` indicates that the pattern can capture trailing words, in which case validation is retried without
    them. Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: "re.Pattern | regex.Pattern"
    is_valid: Callable[[str], bool]
    score: float
    context: str
    needs: str = ""
    may_overrun: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in ``text`` in order, regardless of score."""
        for match in self.pattern.finditer(text) if self.needs in text else ():
            value = match[0]
            while value and not self.is_valid(value):
                value = value.rpartition(" ")[0] if self.may_overrun else ""
            if value:
                start = match.start()
                end = match.start() + len(value)
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD_PATTERN.findall(context_text.lower()))
        bonus = 0 if words.isdisjoint(self.context.split()) else CONTEXT_BONUS
        penalty = 0 if words.isdisjoint(NEGATIVE_CONTEXT_WORDS) else CONTEXT_PENALTY
        return round(min(1.0, self.score + bonus - penalty), 2)


_PHONE_CONTEXT_WORDS = "phone telephone tel mobile cell fax call telefon handy téléphone portable teléfono móvil"

# Base scores of 0.7 or more reach MIN_SCORE in any context; those below MIN_SCORE need a context word.
# The lookbehinds in the first two patterns do not affect the matches. They keep matching linear-time on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.85,
        "email mail contact write courriel correo kontakt",
        needs="@",
    ),
    Recognizer(
        "ip",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        is_ipv4,
        0.7,
        "ip address host server client login adresse dirección",
    ),
    Recognizer(
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_card_number,
        0.75,
        "card credit debit visa mastercard amex cvv expires kreditkarte carte tarjeta",
    ),
    Recognizer(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        is_iban,
        0.8,
        "iban account bank transfer bic konto compte virement cuenta",
        may_overrun=True,
    ),
    Recognizer(
        "ipv6",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        is_ipv6,
        0.6,
        "ip ipv address host server client login",
        needs=":",
    ),
    Recognizer(
        "ssn",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.4,
        "ssn social security taxpayer",
        needs="-",
    ),
    Recognizer(
        "routing",
        re.compile(r"[0-9](?<!\w.)[0-9]{8}\b"),
        is_routing_number,
        0.3,
        "routing aba transit wire",
    ),
    Recognizer(
        "local_phone",
        re.compile(
            r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])"
        ),
        is_phone_number,
        0.4,
        _PHONE_CONTEXT_WORDS,
        needs="-",
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return spans scoring at least ``min_score``, ordered by recognizer, then start. Different kinds may overlap."""
    return [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span.score >= min_score
    ]


def _find_spans_batch(
    recognizers: Sequence[Recognizer], min_score: float, texts: list[bytes]
) -> pa.Array:
    return pa.array(
        [
            find_spans(text.decode(errors="replace"), recognizers, min_score)
            for text in texts
        ],
        _ARROW_SPANS_TYPE,
    )


def _redact_batch(
    recognizers: Sequence[Recognizer], min_score: float, texts: list[bytes]
) -> pa.Array:
    def iter_redacted_parts(text: str) -> Iterator[str]:
        offset = 0
        for span in sorted(
            find_spans(text, recognizers, min_score),
            key=lambda span: (span.start, -span.end),
        ):
            if span.start >= offset:
                yield f"{text[offset : span.start]}[{span.kind.upper()}]"
            offset = max(offset, span.end)
        yield text[offset:]

    return pa.array(
        ["".join(iter_redacted_parts(text.decode(errors="replace"))) for text in texts],
        pa.string(),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, score) for each row. Null or empty text has no spans."""
    spans = text_udf(
        lambda: functools.partial(_find_spans_batch, recognizers, min_score),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and nulls are preserved."""
    redacted = text_udf(
        lambda: functools.partial(_redact_batch, recognizers, min_score), "string"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))

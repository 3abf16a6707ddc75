"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    upper,
    when,
)

from hazeline.llm.batches import map_values
from hazeline.llm.corpus import ID_ONLY, KeepColumns, let, valid_utf8_text

_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double>>"

_CONTEXT_CHARS = 48
_CONTEXT_WEIGHT = 0.3
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_DIGIT = regex.compile("[0-9]")


def passes_luhn_check(number: str) -> bool:
    """Validate a card checksum: after doubling every second digit from the right, the digit sum must be 0 mod 10."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97_check(account: str) -> bool:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and require 1 mod 97."""
    normalized = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    return 16 <= len(_DIGIT.findall(number)) <= 19 and passes_luhn_check(number)


def _is_phone(number: str) -> bool:
    return 8 <= len(_DIGIT.findall(number)) <= 15


def _is_iban(account: str) -> bool:
    return 15 <= len(account.replace(" ", "")) <= 34 and passes_mod_97_check(account)


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Matches of ``pattern`` that pass the ``confirms`` validator start at ``score``. Nearby ``supporting`` words raise
    the score and ``opposing`` words lower it. If ``certain`` is set, valid matches are always reported. Otherwise they
    must reach the minimum score and not overlap a span from an earlier recognizer. Texts containing none of the
    characters in ``needs`` are skipped.
    """

    kind: str
    needs: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: tuple[str, ...]
    opposing: tuple[str, ...] = (
        "order",
        "invoice",
        "serial",
        "tracking",
        "isbn",
        "version",
        "release",
    )
    certain: bool = False

    def confirmed_in(self, text: str) -> list[tuple[int, int]]:
        if not any(char in text for char in self.needs):
            return []
        return [
            match.span()
            for match in regex.finditer(self.pattern, text)
            if self.confirms(match[0])
        ]

    def score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
        words = set(_CONTEXT_WORD.findall(context.lower()))
        context_score = words.isdisjoint(self.opposing) - words.isdisjoint(
            self.supporting
        )
        return round(
            min(max(self.score + _CONTEXT_WEIGHT * context_score, 0.0), 1.0), 6
        )


_DIGITS = "0123456789"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "call",
    "tel",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The lookbehinds in the first two patterns do not affect the matches. They keep the search linear on long character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.8,
        ("email", "mail", "contact", "write", "courriel", "correo"),
        certain=True,
    ),
    Recognizer(
        "ip",
        _DIGITS,
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _is_ip,
        0.6,
        ("ip", "address", "host", "server", "client", "login"),
        certain=True,
    ),
    Recognizer(
        "card",
        _DIGITS,
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        _CARD_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.6,
        _PHONE_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        _DIGITS,
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        _DIGITS,
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_ssn,
        0.3,
        ("ssn", "social", "security"),
    ),
    # Match cards and phones by format when they are too short for the rules above or adjacent to other numbers.
    Recognizer(
        "issuer_card",
        _DIGITS,
        r"\b(?:3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}|(?:4[0-9]|5[1-5])[0-9]{14})\b",
        passes_luhn_check,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        "(",
        r"(?:\+1 )?\([2-9][0-9]{2}\) ?[2-9][0-9]{2}-[0-9]{4}\b",
        bool,
        0.5,
        _PHONE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Return each row's PII ``spans`` (kind, start, end, score), ordered by recognizer and then by start offset.

    Offsets are zero-based, measured in code points and end-exclusive. Matches of one kind are leftmost and
    non-overlapping; a match that fails validation is dropped, not shortened. Null or empty texts have no spans. Each
    row is scanned in full and independently, without a shuffle, so duplicate rows get the same spans. Empty input
    returns an empty result.
    """
    return map_values(
        docs,
        valid_utf8_text(),
        keep,
        _SCHEMA,
        lambda: partial(_find_spans, recognizers, min_score),
    )


def _find_spans(
    recognizers: Sequence[Recognizer], min_score: float, text: str
) -> list[tuple]:
    spans, matched_mask = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.confirmed_in(text):
            score = recognizer.score_at(text, start, end)
            if recognizer.certain or (
                score >= min_score and not any(matched_mask[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                matched_mask[start:end] = b"\1" * (end - start)
    return spans


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first one's placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        with_placeholder = concat(
            acc["text"], preceding_text, lit("<"), upper(span["kind"]), lit(">")
        )
        return struct(
            when(span["start"] < acc["end"], acc["text"])
            .otherwise(with_placeholder)
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    redacted = aggregate(
        sorted_spans, struct(lit("").alias("text"), lit(0).alias("end")), redact_span
    )
    return let(redacted, lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)))

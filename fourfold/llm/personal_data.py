"""PII detection: match candidate spans with regexes, validate them and score them by context."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fourfold.llm.arrays import text_function
from fourfold.llm.documents import select_id_and_text
from fourfold.llm.spans import redacted

CONTEXT_CHARACTERS = 40
SUPPORT_BONUS, DOUBT_PENALTY = 0.35, 0.2
# Context words that suggest a matched number is a false positive.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": "f8"}
)
_LETTERS_PATTERN = regex.compile(r"\p{L}+")


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def is_card_number(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(found: str) -> bool:
    """Return whether the match has 15 to 34 characters and passes the IBAN mod-97 check."""
    compact = found.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _build_iban_pattern() -> str:
    """Build the IBAN regex, trying country-specific lengths first to avoid consuming the next word."""
    known_countries = "|".join(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    any_country = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?:{known_countries}|{any_country})\b"


def is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII entity type.

    ``pattern`` matches leftmost non-overlapping spans; those that fail ``validate`` are dropped
    without a retry. ``trigger`` is a cheap RE2 prefilter that matches every text with a valid span.
    The base ``score`` is raised by a nearby ``context`` word and lowered by a negative context word.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context: str
    validate: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in regex.finditer(self.pattern, text):
            if self.validate(match[0]):
                yield self.kind, *match.span(), self._score(text, *match.span())

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        nearby_words = set(
            _LETTERS_PATTERN.findall(
                f"{before} {text[end : end + CONTEXT_CHARACTERS]}".lower()
            )
        )
        score = self.score + SUPPORT_BONUS * bool(
            nearby_words.intersection(self.context.split())
        )
        return round(
            min(
                1.0, score - DOUBT_PENALTY * bool(nearby_words & NEGATIVE_CONTEXT_WORDS)
            ),
            6,
        )


# The lookbehinds and possessive quantifiers keep the search linear without changing the matches.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger=r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
        score=0.8,
        context="contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.6,
        context="address client host ip login server",
        validate=is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9](?:[ -]?[0-9]){11}",
        score=0.65,
        context="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        validate=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9][ ().0-9-]{8}",
        score=0.6,
        context="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        validate=is_phone_number,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _build_iban_pattern(),
        trigger=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11}",
        score=0.75,
        context="account bank banque compte cuenta iban konto transfer",
        validate=is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.3,
        context="security social ssn taxpayer",
        validate=is_social_security_number,
    ),
)


def detect_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
) -> Column:
    """Return the PII spans (``kind``, ``start``, ``end``, ``score``) scoring at least ``min_score``.

    Offsets are in code points. Spans are sorted by start, then by recognizer order. The default
    ``min_score`` keeps every validated span except social security numbers with no context word.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row_index in np.flatnonzero(
                pc.match_substring_regex(texts, recognizer.trigger)
            ):
                matches = recognizer.find(texts[row_index].as_py())
                spans[row_index].extend(
                    span for span in matches if span[3] >= min_score
                )
        return pa.array(
            [sorted(row, key=lambda span: span[1]) for row in spans],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return text_function(lambda: find_spans, _SPANS_SCHEMA)(text)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
    placeholder: str = "<PERSONAL>",
) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` from ``detect_pii_spans`` and ``redacted`` text.

    Null text is treated as empty and has no spans. Null ids and duplicate rows are preserved, and
    empty input returns no rows. Other columns are ignored.
    """
    with_spans = select_id_and_text(docs).withColumn(
        "spans", detect_pii_spans("text", recognizers, min_score)
    )
    redacted_text = redacted(col("text"), col("spans"), placeholder)
    return with_spans.select("doc_id", "spans", redacted_text.alias("redacted"))

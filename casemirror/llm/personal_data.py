"""Detect PII and secrets by matching regexes, validating the matches, and adjusting scores based on context words."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from casemirror.llm.batches import rebatch_by_bytes

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)

# Positive or negative context words within CONTEXT_LENGTH characters raise or lower a span's score by CONTEXT_STEP.
CONTEXT_LENGTH = 40
CONTEXT_STEP = 0.35

# Words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)

# Positive context words for each kind of span, in English, German, French and Spanish.
EMAIL_CONTEXT_WORDS = frozenset("mail email contact kontakt courriel correo".split())
IP_CONTEXT_WORDS = frozenset("ip ipv host client address adresse dirección".split())
CARD_CONTEXT_WORDS = frozenset(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta".split()
)
PHONE_CONTEXT_WORDS = frozenset(
    "phone telephone tel mobile call fax telefon handy téléphone teléfono móvil".split()
)
IBAN_CONTEXT_WORDS = frozenset(
    "iban account bank konto compte banque cuenta banco".split()
)
SSN_CONTEXT_WORDS = frozenset("ssn social security".split())
SECRET_CONTEXT_WORDS = frozenset(
    "token secret password passwd key apikey bearer passwort schlüssel clé contraseña".split()
)

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

LONG_TOKEN_PATTERN = "[A-Za-z0-9_+/-]{20,}"


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Check the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check the length and mod-97 checksum of an IBAN (ISO 13616)."""
    iban = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        digits := extract_digits(text)
    ) <= max_digits and passes_luhn(digits)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    """Check for many distinct characters and frequent switches between digits, uppercase and lowercase letters."""
    return (
        len(set(text)) >= 10
        and len(re.findall("[0-9]+|[A-Z]+|[a-z]+", text)) >= len(text) / 4 + 1
    )


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. `pattern` finds candidates, `confirms` validates them, `score` is the base score.

    If `lead` is set, the span is extended to the left over those characters, and at least one is required. `hint` is
    a prefilter regex that Arrow evaluates per batch; texts that do not match it are skipped. If `certain` is set,
    spans bypass the score threshold and only the full match is validated. Otherwise a match may have captured
    adjacent words or digits, so a failed validation is retried without them.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: frozenset[str]
    hint: str = "[0-9]"
    lead: str = ""
    certain: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and score of the leftmost non-overlapping matches that pass validation."""
        pattern = re.compile(self.pattern)
        min_start = 0
        position = 0
        while match := pattern.search(text, position):
            start, position = match.span()
            if self.lead:
                start = min_start + len(text[min_start:start].rstrip(self.lead))
                if start == match.start():
                    min_start = position = start + 1
                    continue
            min_start = position
            if end := self._confirmed_end(pattern, text, start, position):
                position = end
                yield start, end, self._score_in_context(text, start, end)
            elif not self.certain:
                position = match.start() + 1

    def _confirmed_end(
        self, pattern: re.Pattern, text: str, start: int, end: int
    ) -> int | None:
        """Return the end of the longest valid match from `start` that stops at `end` or an earlier space, or None."""
        while not self.confirms(text[start:end]):
            end = text.rfind(" ", start, end)
            if self.certain or not pattern.fullmatch(text, start, end):
                return None
        return end

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_LENGTH) : start]} {text[end : end + CONTEXT_LENGTH]}"
        words = set(re.findall(r"[^\W\d_]+", context_text.lower()))
        steps = bool(words & self.context) - bool(words & NEGATIVE_CONTEXT_WORDS)
        return min(1.0, max(0.0, self.score + steps * CONTEXT_STEP))


# Email matches are anchored at the `@` and IP matches at the first digit, to keep matching linear-time on long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lambda text: True,
        0.9,
        EMAIL_CONTEXT_WORDS,
        hint="@",
        lead=MAILBOX_CHARACTERS,
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _is_ipv4,
        0.6,
        IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        _make_card_validator(14, 19),
        0.7,
        CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
        0.7,
        PHONE_CONTEXT_WORDS,
        certain=True,
    ),
)

FURTHER_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        0.9,
        IBAN_CONTEXT_WORDS,
    ),
    # Card numbers adjacent to other digits, such as an expiry date, which the base pattern would also capture.
    # Requiring a bank issuer prefix prevents a match from starting at a year.
    Recognizer(
        "adjoined_card",
        r"\b(?=[3-6]|2[2-7])[0-9]{4}(?:[ -]?[0-9]{4}){3}\b",
        _make_card_validator(16, 16),
        0.5,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"\b[0-9]{13}\b",
        _make_card_validator(13, 13),
        0.3,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[0-9](?:[ ./-]?[0-9]){7,10}\b",
        lambda text: len(set(extract_digits(text))) > 1,
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.4,
        SSN_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        _is_ipv6,
        0.6,
        IP_CONTEXT_WORDS,
        hint=":[0-9A-Fa-f]*:",
    ),
    Recognizer(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*[A-Za-z0-9+/]{40}[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,32}-----)?",
        lambda text: True,
        0.9,
        SECRET_CONTEXT_WORDS,
        hint="PRIVATE KEY",
    ),
    # Access tokens with the prefix of a well-known public service.
    Recognizer(
        "access_token",
        r"(?<![\w-])(?:A[KS]IA[A-Z0-9]{16}\b|(?:gh[opsu]_|glpat-|xox[abps]-|sk_live_|AIza)[\w-]{20,})",
        lambda text: len(set(text[-16:])) >= 8,
        0.9,
        SECRET_CONTEXT_WORDS,
        hint=LONG_TOKEN_PATTERN,
    ),
    # Other long random strings need a context word to count as secrets, since checksums and ids look the same.
    Recognizer(
        "secret",
        rf"(?<![\w+/-]){LONG_TOKEN_PATTERN}=?=?",
        _looks_random,
        0.3,
        SECRET_CONTEXT_WORDS,
        hint=LONG_TOKEN_PATTERN,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + FURTHER_RECOGNIZERS


def find_pii_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[dict]:
    """Return the PII spans in a single text. See `detect_pii` for the output format and filtering rules."""
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end, score in recognizer.spans(text):
            if recognizer.certain or (
                score >= min_score and not all(covered[start:end])
            ):
                spans.append(
                    {
                        "kind": recognizer.kind,
                        "start": start,
                        "end": end,
                        "score": score,
                    }
                )
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span["start"])


def detect_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array column with the `kind`, `start`, `end` and `score` of each PII span in the full text.

    Positions are 0-based code point offsets, and `end` is exclusive. Spans are sorted by start, then by recognizer
    order. Unless its recognizer is `certain`, a span is dropped if it scores below `min_score` or is fully covered by
    spans from earlier recognizers. Null or empty text has no spans. Each text is processed independently, so duplicate
    rows, other columns and empty input need no special handling.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            hints = {recognizer.hint for recognizer in recognizers}
            hint_matches = {
                hint: pc.match_substring_regex(texts, hint).to_pylist()
                for hint in hints
            }
            spans = []
            for row in range(len(texts)):
                applicable = [
                    recognizer
                    for recognizer in recognizers
                    if hint_matches[recognizer.hint][row]
                ]
                spans.append(
                    find_pii_spans(texts[row].as_py(), applicable, min_score)
                    if applicable
                    else []
                )
            yield pa.array(spans, SPANS_TYPE)

    return find_personal_data(text)

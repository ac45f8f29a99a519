"""Candidate PII span detectors and the weak-supervision labeling functions that vote on them.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Patterns use possessive quantifiers and
match only at the start of a run of their characters, so matching takes linear time and constant
stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.binding import let

# Gazetteers: common given names, titles, street types, mail providers and role mailboxes.
GIVEN_NAMES = (
    "Ahmed|Aisha|Alice|Andrea|Anna|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena"
    "|Elizabeth|Emily|Emma|Fatima|François|Hans|Hiroshi|Isabel|Ivan|James|Jane|Javier|Jean|Jennifer"
    "|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Lucas|Maria|María|Marie|Mary|Michael|Mohammed"
    "|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sofia|Susan|Thomas|William|Yuki"
)
TITLES = "Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Mx|Prof|Señor|Señora"
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Square|Street|Terrace"
)
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|outlook|proton|protonmail|yahoo|yandex"
ROLE_MAILBOXES = "admin|contact|help|info|no-?reply|office|sales|support|webmaster"
# Words indicating that a name refers to a place or an institution.
INSTITUTIONS = "Airport|Center|Centre|College|Foundation|Hospital|Inc|Institute|Ltd|Space|University"
# Context words that precede non-personal identifiers, such as order or serial numbers.
NON_PII_CUES = (
    "build|invoice|isbn|model|order|part|release|serial|sku|ticket|tracking|version"
)
UNITS = "bytes|cm|dollars|euros|gb|kg|km|mb|miles|mm|ms|units"

_NAME = r"\p{Lu}\p{Ll}++"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PHONE_CUES = (
    "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone|whatsapp"
)
_MAIL_CUES = "contact|e-?mail|mail|reach|write"
_HOST_CUES = "address|client|host|ip|login|visitor"


@dataclass(frozen=True)
class SpanDetector:
    """A regex ``pattern`` for candidate spans of one ``kind``, with its labeler configuration.

    Texts that do not match ``hint`` are skipped. ``check`` validates a checksum or a range; a
    ``certain`` detector's spans are reported if and only if they pass it. The remaining fields are
    regexes for the conventional format (``layout``), gazetteer values (``personal`` and
    ``impersonal``) and the context words that precede a value (``cues``).
    """

    kind: str
    pattern: str
    hint: str | None
    cues: str
    check: Callable[[Column], Column] | None = None
    certain: bool = False
    layout: str | None = None
    personal: str | None = None
    impersonal: str | None = None


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN has valid mod-97 check digits (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


_CARD_DETECTOR = SpanDetector(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    hint="[0-9]",
    cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
    check=passes_luhn,
    certain=True,
    layout=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    personal=r"^(?:3[47]|4|5[1-5]|6011|65).{11}",
)

DETECTORS = (
    SpanDetector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        certain=True,
        layout=r"^[A-Za-z][^@]*+@.*\.[A-Za-z]{2,24}$",
        personal=rf"(?i)@(?:{MAIL_PROVIDERS})\.|^(?:{GIVEN_NAMES})[._0-9@]",
        impersonal=rf"(?i)^(?:{ROLE_MAILBOXES})@",
    ),
    SpanDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues=_HOST_CUES,
        check=lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
        certain=True,
        layout=r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
    ),
    _CARD_DETECTOR,
    SpanDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        certain=True,
        layout=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,5}$",
        personal=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[ (.-]",
    ),
    SpanDetector(
        "phone",
        r"(?=[(0-9])(?<![\w.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /-][0-9]{2,8}){2,4})(?![\w-])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        layout=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    # Catch card numbers adjacent to another number, where the combined digits fail the Luhn check.
    replace(
        _CARD_DETECTOR,
        pattern=r"[0-9](?<![\w.].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)",
        certain=False,
    ),
    SpanDetector(
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint="[0-9]",
        cues="social security|ssn|taxpayer",
        layout="-",
        impersonal="^(?:000|666|9)|^...[ -]?00|0000$",
    ),
    SpanDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        hint="[0-9]",
        cues="account|bank|compte|cuenta|iban|konto|transfer",
        check=passes_mod97,
        personal="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    SpanDetector(
        "birthdate",
        r"(?=[0-9])(?<![\w.-])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]"
        r"|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})(?!\w)",
        hint="[0-9]",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
    ),
    SpanDetector(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_NAME}){{1,3}} (?:{STREET_TYPES})(?!\p{{L}})",
        hint="[0-9]",
        cues="address|deliver|home|live|lives|resides|ship",
        personal=rf"(?:{STREET_TYPES})$",
    ),
    SpanDetector(
        "email",
        rf"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_DOT}[\w-]++)++",
        hint=r"[\[(]at[\])]",
        cues=_MAIL_CUES,
        layout="[ .)\\]][a-z]{2,6}$",
        personal=rf"\b(?:{MAIL_PROVIDERS})\b",
        impersonal=rf"^(?:{ROLE_MAILBOXES})\b",
    ),
    SpanDetector(
        "name",
        rf"(?=[A-Z])(?<!\p{{L}})(?:(?:{TITLES})\.? {_NAME}(?: {_NAME})?|(?:{GIVEN_NAMES}) {_NAME}"
        rf"|(?<=name is |Name: ){_NAME} {_NAME})",
        hint=None,
        cues="author|contact|customer|dear|name|patient|regards|signed|sincerely",
        layout=rf"^(?:{TITLES})\b",
        personal=rf"(?:^| )(?:{GIVEN_NAMES}) ",
        impersonal=rf" (?:{INSTITUTIONS}|{STREET_TYPES})$",
    ),
)

LABELERS = ("check", "layout", "gazetteer", "cue_before", "cue_after")


def apply_labelers(
    detector: SpanDetector, value: Column, before: Column, after: Column
) -> Column:
    """Return a span's votes in ``LABELERS`` order, given the text just before and after it."""

    def matches(text: Column, pattern: str | None) -> Column:
        return text.rlike(pattern) if pattern else F.lit(False)

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,3}}\W*+$")

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    return F.array(
        F.when(detector.check(value), 1).otherwise(-1) if detector.check else F.lit(0),
        vote(matches(value, detector.layout), value.rlike(r"^\W*+([0-9])(?:\W|\1)*+$")),
        vote(matches(value, detector.personal), matches(value, detector.impersonal)),
        vote(is_preceded_by(detector.cues), is_preceded_by(NON_PII_CUES)),
        vote(
            after.rlike(r"(?i)^\W{1,3}(?:aged|born|home|mobile|personal|private)\b"),
            after.rlike(rf"^\p{{L}}|^ (?:{UNITS}|{INSTITUTIONS})\b"),
        ),
    )

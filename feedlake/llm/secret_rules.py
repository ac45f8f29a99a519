"""Secret detection rules and validators for the checks embedded in credential formats."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets used by credentials, ordered by digit value.
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    ``pattern`` is tried only at the start of a keyword or character run. ``keywords`` are ASCII
    and case-insensitive. For secrets without a keyword prefix, ``run`` gives the character set and
    minimum length of the leading run instead. Matches that fail ``valid`` are discarded, and
    scanning for that kind resumes after the match.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    run: tuple[str, int] | None = None
    valid: Callable[[re.Match], bool] = bool


def has_crc32(match: re.Match) -> bool:
    """Check that group 2 is the Base62-encoded CRC-32 of group 1."""
    return zlib.crc32(match[1].encode()) == _decode_base_n(match[2], BASE62)


def has_base58_check(match: re.Match) -> bool:
    """Check the Base58Check checksum: the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(match[0], BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_check(match: re.Match) -> bool:
    """Check the Bech32 checksum over the prefix and data."""
    prefix, _, data = match[0].lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    remainder = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        high_bits, remainder = divmod(remainder * 32 + value, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def has_token_header(match: re.Match) -> bool:
    """Check that group 1 decodes to a JWT header, a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match[1] + "=="))
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


# Secrets detected by pattern alone.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        valid=lambda match: len(match[2]) >= 6,
    ),
    Rule(
        "access", r"AKIA[A-Z0-9]+", ("AKIA",), valid=lambda match: len(match[0]) >= 20
    ),
    Rule("hex", r"[0-9a-f]+", run=("0123456789abcdef", 24)),
)

# Published credential formats, with checksum validation where the format includes one.
ISSUER_RULES = (
    Rule(
        "github",
        r"\bgh[oprsu]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        ("gho_", "ghp_", "ghr_", "ghs_", "ghu_"),
        valid=has_crc32,
    ),
    Rule(
        "npm", r"\bnpm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b", ("npm_",), valid=has_crc32
    ),
    Rule(
        "wallet",
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        valid=has_base58_check,
    ),
    Rule(
        "age",
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("AGE-SECRET-KEY-1",),
        valid=has_bech32_check,
    ),
    Rule(
        "jwt",
        r"(?<![\w-])(eyJ[\w-]+)\.[\w-]+\.[\w-]{16,}",
        ("eyJ",),
        valid=has_token_header,
    ),
    Rule(
        "slack",
        r"\bxox[abps]-[0-9]{8,}-[A-Za-z0-9-]{16,}",
        ("xoxa-", "xoxb-", "xoxp-", "xoxs-"),
    ),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}", ("rk_live_", "sk_live_")),
    Rule("google", r"\bAIza[\w-]{35}(?![\w-])", ("AIza",)),
    # Encrypted keys start with header lines, and keys in string literals have escaped newlines.
    Rule(
        "pem",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:(?:\s|\\[nr]){1,80}[A-Z][\w-]{1,30}: [^\r\n\\]{1,200}(?=[\r\n\\])){0,8}"
        r"[A-Za-z0-9+/=\s\\]{32,}-----END \1-----",
        ("-----BEGIN ",),
    ),
)

DEFAULT_RULES = GENERIC_RULES + ISSUER_RULES

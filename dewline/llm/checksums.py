"""Checksum validation for credentials and account numbers."""

import string
import zlib
from hashlib import sha256

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def has_crc32_suffix(token: str) -> bool:
    """Check that `prefix_body` ends in the six-digit base-62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_luhn(number: str) -> bool:
    """Check that a card number has a valid Luhn check digit."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check that an IBAN has valid mod-97 check digits."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def passes_base58check(key: str) -> bool:
    """Check that a base-58 key ends in the first four bytes of its payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return sha256(sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value

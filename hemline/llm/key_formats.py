"""Structural validation to distinguish private keys and signed tokens from other high-entropy data."""

import base64
import json

# DER tags (ITU-T X.690) and the magic bytes of an OpenSSH private key file.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OID prefix 1.2.840.113549.1, shared by the password-based encryption schemes.
_PKCS_ARC = bytes.fromhex("2a864886f70d01")
# Valid signature lengths in bytes per algorithm (RFC 7518, RFC 8037). An RSA signature is as long as its key.
_SIGNATURE_BYTES = {
    **{
        "HS256": [32],
        "HS384": [48],
        "HS512": [64],
        "ES256": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for malformed input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if ``data`` is exactly one private key.

    Return ``None`` for anything else, including public keys and certificates.
    """
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_jwt(token: str) -> bool:
    """Check that ``header.claims.signature`` has a JSON header whose algorithm matches the signature length."""
    header, claims, signature = map(decode_base64, token.split("."))
    try:
        return (
            bool(claims)
            and len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_values(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse consecutive DER values into tags and contents. Raise unless they span ``data`` exactly."""
    tags, contents, offset = [], [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data):
            raise ValueError("A value is longer than what holds it.")
        tags.append(tag)
        contents.append(data[offset : offset + length])
        offset += length
    return tags, contents


def _detect_der_format(data: bytes) -> str | None:
    if data[0] != _SEQUENCE:
        return None
    (body,) = _parse_der_values(data)[1]
    tags, contents = _parse_der_values(body)
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, prime1, prime2 = map(int.from_bytes, contents[:6])
        return (
            "rsa_private_key"
            if version <= 1 and modulus and modulus % (prime1 * prime2 or 2) == 0
            else None
        )
    if tags == [_INTEGER] * 6 and contents[0] == b"\0":
        return "dsa_private_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and contents[0] == b"\1"
        and 20 <= len(contents[1]) <= 66
    ):
        return "ec_private_key"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and contents[0] in (b"\0", b"\1"):
        has_algorithm_oid = _parse_der_values(contents[1])[0][0] == _OBJECT_ID
        return (
            "pkcs8_private_key"
            if has_algorithm_oid and len(_parse_der_values(contents[2])[0]) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_der_values(contents[0])[1][0].startswith(
        _PKCS_ARC
    ):
        return "encrypted_private_key"
    return None


def _detect_openssh_format(data: bytes) -> str | None:
    """Check for the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, then the private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A string is longer than the file.")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh_private_key"
        if n_keys and skip_strings(offset + 4, n_keys + 1) == len(data)
        else None
    )

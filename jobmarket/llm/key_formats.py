"""Detect private keys and signed tokens by validating their binary structure."""

import base64
import json
import re

# The ASN.1 tags used in keys, and the bit that marks a tag as constructed (having nested elements).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Possible first bytes of an OpenPGP secret-key packet, and the OpenPGP key algorithm IDs.
OPENPGP_SECRET_KEY_TAGS = (b"\x94", b"\x95", b"\x96", b"\xc5")
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# A block cipher and its initialization vector, which is one block long.
CIPHER_IV_PATTERN = re.compile(r"[A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})")
# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm.
SIGNATURE_LENGTHS = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format of a private key spanning all of ``data``. Public keys return None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(data)
        if data.startswith(OPENPGP_SECRET_KEY_TAGS):
            return _detect_openpgp_format(data)
        return _detect_der_format(data)
    except ValueError:
        return None


def detect_encrypted_key_format(cipher_header: str, data: bytes) -> str | None:
    """Detect an encrypted PEM key by checking that its data aligns to the cipher's block size."""
    cipher_match = CIPHER_IV_PATTERN.fullmatch(cipher_header)
    is_block_aligned = (
        cipher_match and data and len(data) % len(bytes.fromhex(cipher_match[1])) == 0
    )
    return "pem-encrypted" if is_block_aligned else None


def detect_signed_token_format(header: str, signature: str) -> str | None:
    """Return the JWS format if the signature length is valid for the algorithm in the header."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return None
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    has_valid_length = len(decode_base64(signature)) in SIGNATURE_LENGTHS.get(
        algorithm, ()
    )
    return f"jws-{algorithm}" if has_valid_length else None


def _detect_der_format(data: bytes) -> str | None:
    [(tag, body)] = _parse_der_elements(data)
    if tag != SEQUENCE:
        return None
    _check_nested_lengths(body)
    tags, values = zip(*_parse_der_elements(body))
    if tags[:9] == (INTEGER,) * 9:
        _, modulus, _, _, prime1, prime2 = map(int.from_bytes, values[:6])
        return "pkcs1" if modulus and modulus == prime1 * prime2 else None
    if tags == (INTEGER,) * 6 and values[0] == b"\0":
        return "dsa"
    if (
        tags[:2] == (INTEGER, OCTET_STRING)
        and values[0] == b"\1"
        and len(values[1]) >= 20
    ):
        return "sec1"
    if tags[:3] == (INTEGER, SEQUENCE, OCTET_STRING) and values[0] in (b"\0", b"\1"):
        _check_nested_lengths(values[2])
        return "pkcs8" if _parse_algorithm_oid(values[1]) and values[2] else None
    if tags == (SEQUENCE, OCTET_STRING) and _parse_algorithm_oid(values[0]).startswith(
        PBE_OID_PREFIXES
    ):
        return "pkcs8-encrypted"
    return None


def _parse_algorithm_oid(identifier: memoryview) -> bytes:
    (tag, value), *_ = _parse_der_elements(identifier)
    return bytes(value) if tag == OBJECT_ID else b""


def _check_nested_lengths(data: memoryview) -> None:
    stack = [data]
    while stack:
        stack.extend(
            value
            for tag, value in _parse_der_elements(stack.pop())
            if tag & DER_CONSTRUCTED_BIT
        )


def _parse_der_elements(data: bytes | memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER elements into ``(tag, value)`` pairs."""
    elements, rest = [], memoryview(data)
    while rest:
        (tag, length), rest = _read_bytes(rest, 2)
        if length >= 0x80:
            length_bytes, rest = _read_bytes(rest, length - 0x80)
            length = int.from_bytes(length_bytes)
        value, rest = _read_bytes(rest, length)
        elements.append((tag, value))
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    def skip_fields(rest: memoryview, count: int) -> memoryview:
        for _ in range(count):
            length_bytes, rest = _read_bytes(rest, 4)
            _, rest = _read_bytes(rest, int.from_bytes(length_bytes))
        return rest

    # Layout: cipher, KDF, KDF options, key count, public keys, one field with all private keys.
    n_keys, rest = _read_bytes(
        skip_fields(memoryview(data)[len(OPENSSH_MAGIC) :], 3), 4
    )
    return None if skip_fields(rest, int.from_bytes(n_keys) + 1) else "openssh"


def _detect_openpgp_format(data: bytes) -> str | None:
    key_packet, rest = _read_openpgp_packet(memoryview(data))
    while rest:
        _, rest = _read_openpgp_packet(rest)
    # Skip the creation timestamp between the version and the algorithm.
    (version, *_, algorithm), key_material = _read_bytes(key_packet, 6)
    is_key = version in (4, 5, 6) and algorithm in OPENPGP_ALGORITHMS and key_material
    return "openpgp" if is_key else None


def _read_openpgp_packet(data: memoryview) -> tuple[memoryview, memoryview]:
    """Read one old- or new-format packet and return its body and the remaining bytes."""
    (header,), rest = _read_bytes(data, 1)
    if header < 0x80:
        raise ValueError("No packet starts here")
    if header < 0xC0:
        length_bytes, rest = _read_bytes(rest, 1 << (header & 3))
        return _read_bytes(rest, int.from_bytes(length_bytes))
    (first_octet,), rest = _read_bytes(rest, 1)
    if first_octet < 192:
        return _read_bytes(rest, first_octet)
    extra_octets, rest = _read_bytes(rest, 4 if first_octet == 255 else 1)
    return _read_bytes(
        rest,
        int.from_bytes(extra_octets)
        + (0 if first_octet == 255 else (first_octet - 192) * 256 + 192),
    )


def _read_bytes(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("A length reaches beyond the data")
    return data[:count], data[count:]

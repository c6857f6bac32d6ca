"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmarket.llm import queries
from jobmarket.llm.key_formats import OPENSSH_MAGIC, detect_private_key_format
from jobmarket.llm.secret_scan import find_secrets, scan_text
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def der_integers(*values: int) -> bytes:
    return b"".join(
        der(0x02, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def length_prefixed_fields(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(
    data: bytes, label: str = "PRIVATE KEY", headers: tuple[str, ...] = ()
) -> str:
    lines = [*headers, *textwrap.wrap(encode_base64(data), 64)]
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def make_jwt(header: bytes, signature_length: int) -> str:
    parts = (header, b'{"sub":"nobody"}', bytes(range(100, 100 + signature_length)))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P = 2**521 - 1
Q = 2**607 - 1
MATERIAL = bytes(range(200, 232))
RSA = der(0x30, der_integers(0, P * Q, 65537, 5, P, Q, 5, 5, 5))
ED25519 = der(0x30, der(0x06, bytes.fromhex("2b6570")))
PBES2 = der(0x30, der(0x06, bytes.fromhex("2a864886f70d01050d")))
OPENPGP_KEY = b"\x04\0\0\0\0\x16" + MATERIAL * 7
OPENPGP = b"\x95" + len(OPENPGP_KEY).to_bytes(2) + OPENPGP_KEY + b"\xb4\x06nobody"
ENCRYPTED_PEM_HEADERS = (
    "Proc-Type: 4,ENCRYPTED",
    f"DEK-Info: AES-128-CBC,{'0F' * 16}",
    "",
)
KEYS = {
    "openpgp": OPENPGP,
    "pkcs1": RSA,
    "dsa": der(0x30, der_integers(0, P, Q, 2, 3, 4)),
    "sec1": der(
        0x30, der_integers(1), der(0x04, MATERIAL), der(0xA0, der(0x06, b"\x2a\x03"))
    ),
    "pkcs8": der(0x30, der_integers(0), ED25519, der(0x04, der(0x04, MATERIAL))),
    "pkcs8-encrypted": der(0x30, PBES2, der(0x04, MATERIAL)),
    "openssh": OPENSSH_MAGIC
    + length_prefixed_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + length_prefixed_fields(b"p", MATERIAL),
}


def find_confirmed_secrets(text: str) -> list[tuple]:
    return [
        (kind, text[start:end], structure)
        for kind, start, end, structure in scan_text(text)
        if structure
    ]


@pytest.mark.parametrize("structure", KEYS)
def test_confirms_private_key_in_every_encoding(structure):
    key = KEYS[structure]
    for text in (
        encode_pem(key),
        encode_pem(key).replace("\n", r"\n"),
        encode_base64(key),
        key.hex(),
    ):
        assert find_confirmed_secrets(f"🙂 is “{text}”.") == [
            ("private_key", text, structure)
        ]
    double_encoded = encode_base64(encode_pem(key).encode())
    assert find_confirmed_secrets(f"data: {double_encoded}") == [
        ("private_key", double_encoded, f"encoded-{structure}")
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n    ", r"\n"])
def test_confirms_armored_keys_with_headers_and_checksum(line_break):
    pgp_with_checksum = encode_pem(
        OPENPGP, "PGP PRIVATE KEY BLOCK", ("Comment: made-up", "")
    ).replace("-----END", "=AAAA\n-----END")
    encrypted_pem = encode_pem(MATERIAL * 4, "RSA PRIVATE KEY", ENCRYPTED_PEM_HEADERS)
    for structure, block in {
        "openpgp": pgp_with_checksum,
        "pem-encrypted": encrypted_pem,
    }.items():
        block = block.replace("\n", line_break)
        assert find_confirmed_secrets(f"key: {block} end") == [
            ("private_key", block, structure)
        ]


@pytest.mark.parametrize(
    "length", [bytes([192, 230 - 192]), b"\xff" + (230).to_bytes(4)]
)
def test_detects_openpgp_new_packet_format(length):
    assert (
        detect_private_key_format(b"\xc5" + length + OPENPGP_KEY + b"\xcd\x06nobody")
        == "openpgp"
    )


@pytest.mark.parametrize("width", range(48, 81))
def test_confirms_line_wrapped_key_without_armor(width):
    for structure, data in {
        "pkcs1": RSA,
        "encoded-pkcs1": encode_pem(RSA).encode(),
    }.items():
        block = "\n  ".join(textwrap.wrap(encode_base64(data).rstrip("="), width))
        assert find_confirmed_secrets(f"key: |\n  {block}\nnext: 1") == [
            ("private_key", block, structure)
        ]


def test_confirms_signed_jwt():
    token = make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32)
    assert find_confirmed_secrets(f"see eyes.{token}. Next") == [
        ("signed_token", token, "jws-HS256")
    ]


@pytest.mark.parametrize(
    "text",
    [
        encode_pem(RSA[:-1]),
        encode_pem(RSA + b"\0"),
        encode_pem(der(0x30, der_integers(0, P * Q + 2, 65537, 5, P, Q, 5, 5, 5))),
        encode_pem(
            der(0x30, der_integers(1), der(0x04, MATERIAL), der(0xA0, b"\x06\x09\x2a"))
        ),
        encode_pem(der(0x30, ED25519, der(0x03, b"\0" + MATERIAL)), "PUBLIC KEY"),
        encode_pem(b"your key goes here" * 5),
        encode_pem(OPENPGP[:-1], "PGP PRIVATE KEY BLOCK"),
        encode_pem(b"\x99" + OPENPGP[1:], "PGP PUBLIC KEY BLOCK"),
        encode_pem(MATERIAL * 4 + b"\0", "RSA PRIVATE KEY", ENCRYPTED_PEM_HEADERS),
        encode_pem(MATERIAL * 4, "MESSAGE", ENCRYPTED_PEM_HEADERS),
        "-----BEGIN PRIVATE KEY-----\n" * 50_000,
        textwrap.fill(encode_base64(bytes(range(256)) * 100), 76),
        encode_base64(bytes(range(256))),
        make_jwt(b'{"alg":"HS256"}', 31),
        make_jwt(b'{"alg":"none"}', 32),
        make_jwt(b'{"alg":["HS256"]}', 32),
        make_jwt(b'{"alg":' + b"[" * 100_000, 32),
    ],
    ids=range(17),
)
def test_does_not_confirm_false_positives(text):
    assert find_confirmed_secrets(text) == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_keys_never_raise(key, offset, replacement):
    assert detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    ) in {None, *KEYS}


def test_reports_regex_matches(spark, tmp_path):
    text = (
        'é API_KEY\' = "0123456789abcdef" token=tooshort.11 to\u212aen=kelvin.sign.no '
        "AKIA0000TEST0000TE AKIA0000TEST0000T 0123456789abcde"
    )
    expected_spans = "assign:2:30,hex:14:30,access:71:89"
    data_dir = write_tables(tmp_path, documents=[(1, text), (2, None)])
    assert collect_sorted(queries.secrets(spark, data_dir)) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_find_secrets_handles_edge_case_texts(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2)
    )
    assert [
        spans
        for _, spans in collect_sorted(
            documents_df.select("doc_id", find_secrets("text"))
        )
    ] == [
        [("hex", 0, 50_000, None)] if text == "7" * 50_000 else []
        for text in EDGE_CASE_TEXTS * 2
    ]

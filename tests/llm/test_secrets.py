"""Tests for secret detection and redaction. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from hemline.llm import queries
from hemline.llm.secrets import PLAIN_KINDS, find_secrets, redact_secrets, scan_text
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    add_conflicting_columns,
)

RANDOM_BYTES = random.Random(1).randbytes(300)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: dict, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_PRIMES = 2**521 - 1, 2**607 - 1
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa": encode_der(
        0x30,
        integers(
            0, RSA_PRIMES[0] * RSA_PRIMES[1], 65537, 3**600, *RSA_PRIMES, 5, 7, 11
        ),
    ),
    "dsa": encode_der(0x30, integers(0, *RSA_PRIMES, 2, 3**200, 5**60)),
    "ec": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")),
    ),
    "pkcs8": encode_der(
        0x30,
        integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES),
}
KEY_FORMATTERS = {
    "one line": encoded,
    "wrapped": lambda key: "\r\n  ".join(textwrap.wrap(encoded(key), 64)),
    "in JSON": lambda key: "\\n".join(textwrap.wrap(encoded(key), 70)),
    "hex": lambda key: key.hex().upper(),
    "hex pairs": lambda key: key.hex(":"),
    "encoded twice": lambda key: encoded(
        f"-----BEGIN KEY-----\n{encoded(key)}\n-----END KEY-----\n".encode()
    ),
}


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PLAIN_KINDS
    ]


@pytest.mark.parametrize("spelling", KEY_FORMATTERS)
@pytest.mark.parametrize("encoding", KEYS)
def test_detects_exact_private_key_span_in_every_format(encoding, spelling):
    secret = KEY_FORMATTERS[spelling](KEYS[encoding])
    for prefix, suffix in (
        ("é🧵 ", "."),
        ("-----BEGIN KEY-----\n", "\n-----END KEY-----"),
        ("KEY-----\\n", "\nmore"),
    ):
        assert confirmed(prefix + secret + suffix) == [
            (f"{encoding}_private_key", secret)
        ]


def test_ignores_public_keys_malformed_keys_and_random_bytes():
    public_key = encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33])
    )
    bad_modulus_key = encode_der(
        0x30, integers(0, 3**700, 65537, 3**600, *RSA_PRIMES, 5, 7, 11)
    )
    corrupted_keys = [
        corrupt(key)
        for key in KEYS.values()
        for corrupt in (lambda key: key[:-1], lambda key: key + b"\0")
    ]
    noise = [b"\x30" + random.Random(seed).randbytes(60) for seed in range(3000)]
    assert (
        confirmed(
            " ".join(
                map(
                    encoded,
                    [
                        public_key,
                        bad_modulus_key,
                        RANDOM_BYTES,
                        *corrupted_keys,
                        *noise,
                    ],
                )
            )
        )
        == []
    )


def test_detects_jwt_only_when_algorithm_matches_signature_length():
    valid_tokens = [
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"kid": "1", "alg": "RS256"}, 256),
    ]
    invalid_tokens = [
        make_jwt(header, 40)
        for header in ({"alg": "HS256"}, {"alg": "none"}, {"alg": []}, {"a": "bcd"})
    ]
    assert confirmed(", ".join(valid_tokens + invalid_tokens)) == [
        ("signed_token", token) for token in valid_tokens
    ]


def test_prefilter_has_no_false_negatives(spark):
    secrets = [
        formatter(key) for key in KEYS.values() for formatter in KEY_FORMATTERS.values()
    ] + [make_jwt({"alg": "HS256"}, 32)]
    texts = [
        *EDGE_CASE_TEXTS,
        *secrets,
        "PassWord' : \"hunter2",
        "AKIA" + "Z" * 16,
        "ab" * 12,
    ]
    results_by_id = collect_by_id(
        find_secrets(add_conflicting_columns(make_documents(spark, texts), "secrets"))
    )
    assert [
        list(map(tuple, results_by_id[id_].secrets)) for id_ in range(len(texts))
    ] == [scan_text(t or "") for t in texts]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_regexes(spark, usual_corpus, tmp_path):
    tricky_texts = [
        "token=token=abcdef",
        "token=a token=abcdef",
        "ſecret=abcdef",
        f"🧵{'a' * 23} {'0' * 24}apikey=abcdef",
    ]
    texts = [*EDGE_CASE_TEXTS, *tricky_texts, "AKIA" * 4, "AKIA" * 5]
    texts += [
        row.text
        for row in queries.read_table(spark, usual_corpus, "documents").collect()
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for id_, spans in enumerate(find_reference_spans(text or "") for text in texts):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN_KINDS]
        expected.append(
            (
                id_,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.document_secrets(spark, str(tmp_path)).collect(), expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_by_text = {
        f'é token = "{"c0ffee" * 5}" and {encoded(KEYS["ec"])}!': 'é #" and #!',
        "plain": "plain",
        None: None,
    }
    docs_df = add_conflicting_columns(
        make_documents(spark, expected_by_text), "secrets"
    )
    redacted_df = redact_secrets(docs_df.union(docs_df), "#")
    assert_same_rows(
        redacted_df.collect(),
        [(row[0], expected_by_text[row.text], *row[2:]) for row in docs_df.collect()]
        * 2,
    )
    assert redact_secrets(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit",
    ["a", "A1:", "ey", "eyJhbGciOiJI.", " ", "token ", "x" * 50 + "\n", "x" * 39 + " "],
)
def test_detects_secret_at_end_of_long_adversarial_text(unit):
    assert (
        scan_text(unit * (300_000 // len(unit)) + " ; secret: swordfish")[-1][0]
        == "assign"
    )

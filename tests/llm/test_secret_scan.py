"""All credentials and account numbers in this module are fake test data."""

import random
import re
import zlib
from hashlib import sha256

from dewline.llm import jobs
from dewline.llm.checksums import BASE58, BASE62
from dewline.llm.secret_scan import (
    BASE_RULES,
    CHECKSUM_RULES,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    read_table_rows,
    sort_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def brute_force(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def encode_number(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def test_prefilter_preserves_all_regex_matches(spark):
    parts = "password PassWd secret toKen toKen api_key APIKEY AKIA akia = : ' \" é 🙂 x - _".split()
    parts += [
        " ",
        "  ",
        "\n",
        "0123abcd",
        "deadbeef",
        "ABCDEF12",
        "ZZZZZZZ",
        "7",
        "token=",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(2000)
    ] + make_edge_case_rows()
    rows += [
        (3000, "f" * 300_000),
        (3001, "a" * 15),
        (3002, "token=secret= abcdefghijklm"),
    ]
    result = find_secrets(documents(spark, rows), BASE_RULES).collect()
    assert {secret.kind for row in result for secret in row.secrets} == set(
        REFERENCE_RULES
    )
    assert sort_rows(
        (row.doc_id, [secret[:3] for secret in row.secrets]) for row in result
    ) == sort_rows((doc_id, brute_force(text)) for doc_id, text in rows)


def test_detects_only_secrets_with_valid_checksums(spark):
    body = "MadeUpForThisTest0123456789xyz"
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += sha256(sha256(key).digest()).digest()[:4]
    secrets = [
        (
            "service_token",
            f"npm_{body}{encode_number(zlib.crc32(body.encode()), BASE62, 6)}",
        ),
        ("card", "4111111111111111"),
        ("card", "4111 1111 1111 1111"),
        ("card", "3782-822463-10005"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
        ("wallet_key", encode_number(int.from_bytes(key), BASE58, 111)),
    ]
    corrupted = [
        value[:-1] + ("3" if value[-1] != "3" else "4") for _, value in secrets
    ]
    texts = [
        f"🙂 IBAN: {value}, etc."
        for value in [*(value for _, value in secrets), *corrupted]
    ]
    result = sorted(
        find_secrets(documents(spark, [*enumerate(texts)]), CHECKSUM_RULES).collect()
    )
    assert [
        (secret.kind, texts[row.doc_id][secret.value_start : secret.end])
        for row in result
        for secret in row.secrets
    ] == secrets


def test_redaction(spark):
    rows = [(1, f"é token={'ab12' * 5}.x and {'c' * 16}"), (2, "nothing"), (None, None)]
    expected = [(1, "é token=[SECRET] and [SECRET]"), *rows[1:]]
    result = redact_secrets(documents(spark, rows)).collect()
    assert sort_rows(result) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    report = {
        row.doc_id: row for row in jobs.secret_report(spark, medium_dir).collect()
    }
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        spans, row = [
            ":".join(map(str, secret)) for secret in brute_force(text)
        ], report[doc_id]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == spans
        assert all(
            row[f"n_{kind}"] == ",".join(spans).count(kind) for kind in REFERENCE_RULES
        )

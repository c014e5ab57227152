"""Detection and redaction of credentials and account numbers in documents.

A single Aho-Corasick pass over each text finds the keywords of all rules. A rule's regex is
evaluated only where one of its keywords starts, and matches must pass checksum validation if the
format has a checksum. The scan requires no shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import map_texts, broadcast_per_worker
from dewline.llm.checksums import (
    has_crc32_suffix,
    passes_base58check,
    passes_luhn,
    passes_mod97,
)
from dewline.llm.columns import doc_id, unpack_struct

_SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
)
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(["start", "end", "value_start"], pa.int64()),
        }
    )
)
# Keyword search lowercases the text and maps every hex digit to 0, so that a run of digits can
# also serve as a keyword.
_NORMALIZATION_TABLE = bytes(
    48 if chr(byte) in string.hexdigits else byte for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of `pattern` that passes `is_valid` must start with one of the `keywords`. If the
    pattern ends with a named group `value`, only that group is validated and redacted; otherwise
    the whole match is.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    """Return a minimum-length validator for formats without a checksum."""
    return lambda secret: len(secret) >= min_length


BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length_validator(12),
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length_validator(18)),
    Rule("hex", ("0" * 16,), r"[0-9a-f]+", min_length_validator(16)),
)
CHECKSUM_RULES = (
    Rule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        has_crc32_suffix,
    ),
    Rule(
        "card",
        ("0" * 15, "0000 0000", "0000-0000"),
        r"\b(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}([ -]?)\d{6}\2\d{5})\b",
        passes_luhn,
    ),
    Rule(
        "iban",
        ("iban",),
        r"(?i:iban)[:= ]{1,3}(?P<value>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b",
        passes_mod97,
    ),
    Rule(
        "wallet_key",
        ("xprv",),
        r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b",
        passes_base58check,
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and its `secrets`, sorted by start offset and then by rule order.

    Each secret has a `kind`, the `start` and exclusive `end` of its match, and a `value_start` that
    skips any label such as "token=". Offsets are in code points. Matches of the same rule are
    leftmost and non-overlapping; matches of different rules may overlap. Null and empty texts have
    no secrets. Each row is scanned in full and independently, regardless of its id. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    get_scanner = broadcast_per_worker(docs.sparkSession, lambda: _Scanner(rules))

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        secrets = [
            get_scanner().scan(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return [pa.array(secrets, _SECRETS_ARROW_TYPE)]

    return map_texts(docs, [doc_id()], scan_batch, _SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, preserving all rows and columns.

    Overlapping secrets are replaced with a single mask.
    """
    get_scanner = broadcast_per_worker(docs.sparkSession, lambda: _Scanner(rules))

    def redact_text(text: str) -> str | None:
        clean_segments, cursor = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start in get_scanner().scan(text)
        ):
            if start >= cursor:
                clean_segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*clean_segments, text[cursor:]]) if clean_segments else None

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted_texts = [
            redact_text(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return [pa.array(redacted_texts, pa.string())]

    redacted = map_texts(
        docs, [F.struct("*").alias("row")], redact_batch, "changed string"
    )
    return unpack_struct(
        redacted, F.col("row").withField("text", F.coalesce("changed", "row.text"))
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_for_keyword_search(keyword)].add(rule_id)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.keywords.add_word(keyword, (len(keyword), rule_ids))
        self.keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        matches, resume_at = [], [0] * len(self.rules)
        for last_index, (keyword_length, rule_ids) in (
            self.keywords.iter(_normalize_for_keyword_search(text))
            if self.rules
            else ()
        ):
            start = last_index + 1 - keyword_length
            for rule_id in rule_ids:
                if start < resume_at[rule_id]:
                    continue
                if match := self.patterns[rule_id].match(text, start):
                    resume_at[rule_id] = match.end()
                    value_group = match.re.groupindex.get("value", 0)
                    if self.rules[rule_id].is_valid(match[value_group]):
                        matches.append(
                            (start, rule_id, match.end(), match.start(value_group))
                        )
        return [
            (self.rules[rule_id].kind, start, *rest)
            for start, rule_id, *rest in sorted(matches)
        ]


def _normalize_for_keyword_search(text: str) -> str:
    """Normalize text for keyword search, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )

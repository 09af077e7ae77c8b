"""Row-level secret detection and redaction, using built-in functions and no shuffle."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    get,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyfold.llm.documents import sanitized_text
from tallyfold.llm.spans import find_matches, let, merge_spans, replace_spans


class PatternRule(NamedTuple):
    """Flags a ``pattern`` match whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class EntropyRule(NamedTuple):
    """Flags a token over an ASCII ``alphabet`` if any ``window`` reaches ``min_bits`` entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Password and token assignments, cloud access keys, and long hexadecimal strings.
PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)

# About 99.9% of random windows drawn from each alphabet reach its threshold.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9a-fA-F", window=20, min_bits=2.7),
    EntropyRule("entropy_upper", "A-Z0-9", window=20, min_bits=3.2),
    EntropyRule("entropy_lower", "a-z0-9", window=20, min_bits=3.2),
    EntropyRule("entropy_mixed", "A-Za-z0-9+/_-", window=20, min_bits=3.48),
)

# Known high-entropy false positives. A pattern must match the whole token.
ALLOW_LIST = (
    # Numbers, and single-case words with or without separators.
    r"[0-9]+|[A-Z]?[a-z/_-]+|[A-Z/_-]+",
    # Camel-case identifiers, and paths made of them.
    r"(?:[/_-]?[A-Z]?[a-z]{2,}+)++",
    # UUIDs.
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Documentation placeholders, and sequential letters or digits.
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|12345678).*",
)

# Fixed-point scale for sums of c * log2(c), so the sliding window accumulates no rounding error.
_UNITS_PER_BIT = 1 << 24
_ASCII = 128


def find_secrets(
    docs: DataFrame,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each row's full text and add ``secrets``, an array of (``kind``, ``start``, ``end``).

    Offsets are zero-based code points, end-exclusive. Spans are ordered by start, then by rule.
    Spans can overlap only if their kinds differ. The allow list suppresses only entropy findings,
    never a match of ``PATTERN_RULES``. A null or empty text yields an empty array.
    """
    return docs.withColumn("secrets", _secrets(entropy_rules, allow_list))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``replacement``.

    Overlapping or adjacent spans are merged first. All rows are preserved, and texts without
    secrets, including nulls, are unchanged.
    """

    def redact(secrets: Column) -> Column:
        redacted = replace_spans(sanitized_text(), merge_spans(secrets), replacement)
        return when(size(secrets) > 0, redacted).otherwise(col("text"))

    return docs.withColumn("text", let(_secrets(entropy_rules, allow_list), redact))


def peak_entropy(token: Column, window: int) -> Column:
    """Return the maximum Shannon entropy (bits per character) of any ``window`` of an ASCII string.

    For character counts c in the window, the entropy is log2(window) - sum(c log2 c) / window.
    Each step updates only the counts of the outgoing and incoming characters, and adjusts the sum
    incrementally. Returns null for a string shorter than the window.
    """
    terms = [
        round(c * math.log2(max(c, 1)) * _UNITS_PER_BIT) for c in range(window + 1)
    ]
    term_lookup = lit(terms).cast("array<long>")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(acc: Column, code: Column, delta: int) -> Column:
        count = get(acc.counts, code)
        before = F.slice(acc.counts, 1, code)
        after = F.slice(acc.counts, code + 2, _ASCII)
        total = acc.total + get(term_lookup, count + delta) - get(term_lookup, count)
        return make_state(concat(before, array(count + delta), after), total, acc.least)

    def min_window_total(codes: Column) -> Column:
        def slide(acc: Column, i: Column) -> Column:
            trimmed = when(
                i >= window, update_count(acc, get(codes, i - window), -1)
            ).otherwise(acc)
            return let(
                let(trimmed, lambda state: update_count(state, get(codes, i), 1)),
                lambda new: make_state(
                    new.counts,
                    new.total,
                    when(i >= window - 1, least(new.total, new.least)),
                ),
            )

        init = array_repeat(lit(0), _ASCII), lit(0).cast("long"), lit(None).cast("long")
        return aggregate(
            sequence(lit(0), size(codes) - 1), make_state(*init), slide
        ).least

    codes = transform(split(token, ""), lambda character: F.ascii(character))
    return math.log2(window) - let(codes, min_window_total) / (window * _UNITS_PER_BIT)


def _secrets(entropy_rules: Sequence[EntropyRule], allow_list: Sequence[str]) -> Column:
    rules = [*PATTERN_RULES, *entropy_rules]
    kinds = lit([rule.kind for rule in rules])

    def tag_spans(spans: Column, rule_index: int) -> Column:
        rule = lit(rule_index).alias("rule")
        return transform(
            spans,
            lambda span: struct(span.start.alias("start"), rule, span.end.alias("end")),
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(kinds, span.rule).alias("kind")
        return struct(kind, span.start.alias("start"), span.end.alias("end"))

    def scan(text: Column) -> Column:
        matches = [_pattern_spans(text, rule) for rule in PATTERN_RULES]
        matches += [_entropy_spans(text, rule, allow_list) for rule in entropy_rules]
        return sort_array(
            concat(*(tag_spans(spans, i) for i, spans in enumerate(matches)))
        )

    return transform(let(sanitized_text(), scan), resolve_kind)


def _pattern_spans(text: Column, rule: PatternRule) -> Column:
    return F.filter(
        find_matches(text, rule.pattern),
        lambda span: length(regexp_extract(span.value, rule.pattern, rule.group))
        >= rule.min_length,
    )


def _entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    allowed = "|".join(f"^(?:{pattern})$" for pattern in allow_list) or "^$"

    def is_secret(span: Column) -> Column:
        return ~span.value.rlike(allowed) & (
            peak_entropy(span.value, rule.window) >= rule.min_bits
        )

    return F.filter(
        find_matches(text, f"[{rule.alphabet}]{{{rule.window},}}"), is_secret
    )

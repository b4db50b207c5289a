"""Secret detection and redaction using known patterns and entropy.

In addition to the known patterns, every long run of key-like characters is a candidate. Within a
candidate, the runs of each character class are scored separately, so a name prefixed to a key does
not raise its threshold. A run is reported if any of its windows reaches the class's Shannon entropy
threshold, so a random key is detected even inside a long low-entropy string. The sliding window
updates its character counts incrementally. An allow-list suppresses harmless candidates and runs.

The scan is a single column expression: there is no shuffle and no Python on the executors.
"""

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from firstlight.llm.corpus import read_corpus, select_texts, sanitized_text
from firstlight.llm.expressions import let, prefix_scan

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A known secret type: a match of ``pattern`` with a value of at least ``min_length``.

    ``group`` is the capture group holding the value. It must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Ordered from narrowest to widest. The last alphabet is a superset of the others.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567=", window=20, min_bits=3.5
    ),
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, window=20, min_bits=3.3
    ),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, window=20, min_bits=3.3
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_=-",
        window=20,
        min_bits=3.9,
    ),
)

_WORD = "(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z]))"
# Candidates, and runs within them, are ignored if they fully match one of these patterns.
ALLOW_LIST = (
    "[0-9+/_=-]++",
    # Words, and identifiers or paths made of words and short numbers.
    f"(?:{_WORD}|[+/_=-]|[a-zA-Z]?[0-9]{{0,4}}+(?:[+/_=-]|$))++",
    # UUIDs.
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Placeholders and sequential letters or digits.
    "(?i:.*(?:example|placeholder|xxxxxx|abcdefgh|0123456789).*)",
)


def find_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (see ``secret_spans``) for every document.

    Null and empty texts have no secrets, and long texts are scanned in full. Duplicate rows and
    rows with null ids each produce an output row. Other columns are ignored.
    """
    spans = secret_spans(col("text"), allow_list)
    return select_texts(documents).select("doc_id", spans.alias("secrets"))


def secret_spans(
    text: Column, allow_list: Sequence[str] = ALLOW_LIST, values_only: bool = False
) -> Column:
    """Return an array of ``(kind, start, end)`` with 0-based, end-exclusive code point offsets.

    Spans may overlap. They are sorted by start; on a tie ``SECRET_PATTERNS`` come first, in listed
    order. The allow-list applies only to entropy findings, so a pattern match is always reported.
    Its span is the full match, including the name in an assignment, unless ``values_only`` is set.
    """
    pattern_spans = [
        _pattern_spans(text, rule, rank, values_only)
        for rank, rule in enumerate(SECRET_PATTERNS)
    ]
    sorted_spans = sort_array(
        concat(*pattern_spans, _entropy_spans(text, allow_list, len(SECRET_PATTERNS)))
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def redact_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in ``text`` with ``PLACEHOLDER``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged. If an
    ``n_chars`` column exists, it is recomputed for redacted texts. In an assignment, only the
    value is redacted.
    """
    redacted = let(
        sanitized_text(),
        lambda text: let(
            secret_spans(text, allow_list, values_only=True),
            lambda spans: when(size(spans) > 0, _redact_spans(text, spans)),
        ),
    )
    with_redacted = documents.select(
        struct("*").alias("row"), redacted.alias("redacted")
    )
    columns = {name: col("row")[name] for name in documents.columns}
    columns["text"] = coalesce("redacted", columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = coalesce(length("redacted"), columns["n_chars"])
    return with_redacted.select(*(value.alias(name) for name, value in columns.items()))


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum window entropy of a ``char_class`` string, in bits per character.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c * log2(c)) / w. Each
    step changes two counts, and so two terms of the sum. The scan short-circuits at the first
    window reaching ``enough`` bits and returns its entropy, which saves work on long encoded blobs.
    """
    window = char_class.window
    entropy_terms = lit(
        [count * math.log2(max(count, 1)) for count in range(window + 1)]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def get_max_entropy(acc: Column) -> Column:
        return math.log2(window) - acc["least"] / window

    def update_state(acc: Column, step: Column) -> Column:
        return when(get_max_entropy(acc) >= enough, acc).otherwise(
            slide_window(acc, step)
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        increase = entropy_terms[counts[entering] + 1] - entropy_terms[counts[entering]]
        leaving_delta = (
            entropy_terms[counts[leaving]] - entropy_terms[counts[leaving] - 1]
        )
        decrease = when(leaving < 0, 0.0).otherwise(leaving_delta)
        total = acc["total"] + when(entering == leaving, 0.0).otherwise(
            increase - decrease
        )
        new_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        return make_state(
            new_counts, total, least(acc["least"], when(step["is_full"], total))
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("entering"),
                when(i < window, -1).otherwise(symbols[i - window]).alias("leaving"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda char: position(char, lit(char_class.alphabet)) - 1
    )
    initial = make_state(
        lit([0] * len(char_class.alphabet)), lit(0.0), entropy_terms[window]
    )
    return aggregate(let(symbols, build_steps), initial, update_state, get_max_entropy)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per pattern, a digest of those matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and its ``end`` offset, computed from cumulative lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, prefix_scan(strides, operator.add)).otherwise(
            array()
        )
        return zip_with(
            values, ends, lambda v, end: struct(v.alias("value"), end.alias("end"))
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _span(match: Column, kind: Column, rank: int) -> Column:
    start = match["end"] - length(match["value"])
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        kind.alias("kind"),
        match["end"].alias("end"),
    )


def _pattern_spans(
    text: Column, rule: SecretPattern, rank: int, values_only: bool
) -> Column:
    def extract_value(match: Column) -> Column:
        return regexp_extract(match["value"], rule.pattern, rule.group)

    def to_span(match: Column) -> Column:
        target = (
            match.withField("value", extract_value(match)) if values_only else match
        )
        return _span(target, lit(rule.kind), rank)

    matches = _find_matches(text, rule.pattern)
    valid_matches = F.filter(
        matches, lambda m: length(extract_value(m)) >= rule.min_length
    )
    return transform(valid_matches, to_span)


def _entropy_spans(text: Column, allow_list: Sequence[str], base_rank: int) -> Column:
    def find_candidates(source: Column, char_class: CharacterClass) -> Column:
        runs = _find_matches(source, _build_run_regex(char_class))
        return F.filter(
            runs, lambda run: ~run["value"].rlike(f"^(?:{'|'.join(allow_list)})$")
        )

    def scan_class(candidate: Column, char_class: CharacterClass, rank: int) -> Column:
        def is_high_entropy(run: Column) -> Column:
            entropy = max_window_entropy(
                run["value"], char_class, enough=char_class.min_bits
            )
            return entropy >= char_class.min_bits

        def build_spans(offset: Column) -> Column:
            kind = lit(char_class.kind)
            runs = F.filter(
                find_candidates(candidate["value"], char_class), is_high_entropy
            )
            return transform(
                runs,
                lambda run: _span(
                    run.withField("end", offset + run["end"]), kind, rank
                ),
            )

        return let(candidate["end"] - length(candidate["value"]), build_spans)

    def scan_candidate(candidate: Column) -> Column:
        ranked = enumerate(CHARACTER_CLASSES, base_rank)
        return _drop_nested_spans(
            concat(*(scan_class(candidate, c, rank) for rank, c in ranked))
        )

    return flatten(
        transform(find_candidates(text, CHARACTER_CLASSES[-1]), scan_candidate)
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span. For identical ranges, keep the lowest rank."""

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], span.alias("span"))

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["end"] > zeroifnull(get(max_ends, i - 1)),
            ),
        )

    return let(sort_array(transform(spans, add_sort_key))["span"], keep_outermost)


def _build_run_regex(char_class: CharacterClass) -> str:
    return f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with ``PLACEHOLDER``, merging overlaps."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            leading_text = when(
                span["start"] >= prev_end, slice_text(prev_end, span["start"])
            )
            return concat(leading_text, lit(PLACEHOLDER))

        trailing_text = slice_text(element_at(max_ends, -1), size(chars))
        return concat_ws("", transform(spans, build_segment), trailing_text)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        split(text, ""),
        lambda chars: let(max_ends, lambda ends: rebuild_text(chars, ends)),
    )

"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firstlight.llm import secret_scan
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_corpus_rows

HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"
RANDOM_KEY = "q7Zk3Vb9XnR2mT5wLc8YhJ4s"
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "paſſword",
        "passwd",
        "AKIA",
        "QWERTY123456",
    ),
    *("=", ": ", " ", '"', "'", "\n", "é", "🦩", "hunter2", "abcdef", ".", HEX_KEY),
]


def collect_spans_by_id(df) -> dict:
    return {row.doc_id: list(map(tuple, row.secrets)) for row in df.collect()}


def test_known_patterns_match_brute_force_on_corpus(spark, generated, capsys):
    result_df = secret_scan.secret_findings(spark, generated)
    assert_same_rows(
        result_df.drop("spans"),
        brute_force.build_secrets_report(read_corpus_rows(generated)),
    )
    assert not result_df.filter(col("spans").contains("entropy_")).isEmpty()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_known_patterns_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=30))) for i in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "token=secret: abcdefghij"),
        (-2, f"é {HEX_KEY} " * 2000),
    ]
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    pattern_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    result_df = secret_scan.find_secrets(documents(spark, rows)).select(
        "doc_id", pattern_spans
    )
    assert_same_rows(
        result_df,
        [(doc_id, brute_force.find_known_secrets(text)) for doc_id, text in rows],
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'🦩 Token = "{HEX_KEY}" passwd=hunter2 apikey:hunter22')]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    digest = brute_force.sha256("assign:2:43,hex:11:43,assign:60:75")
    spans = "assign:2:43,hex:11:43,entropy_hex:11:43,assign:60:75"
    result_df = secret_scan.secret_findings(spark, str(tmp_path))
    assert_same_rows(result_df, [(1, 2, 0, 1, digest, spans)])


@pytest.mark.parametrize(
    "characters", secret_scan.CHARACTER_CLASSES, ids=lambda c: c.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng, size = random.Random(6), characters.window
    candidates = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 70)], k=rng.randint(size, 90)
            )
        )
        for _ in range(60)
    ]
    input_df = make_dataframe(
        spark, "candidate STRING", [(text,) for text in candidates]
    )
    entropy_col = secret_scan.max_window_entropy(col("candidate"), characters)
    for text, actual in input_df.select("candidate", entropy_col).collect():
        windows = (text[i : i + size] for i in range(len(text) - size + 1))
        assert actual == pytest.approx(max(map(brute_force.entropy, windows)), abs=1e-9)


def test_entropy_scan_stops_at_first_window_reaching_threshold(spark):
    characters = secret_scan.CHARACTER_CLASSES[-1]
    size = characters.window
    threshold = characters.min_bits
    candidates = [RANDOM_KEY * 500, "ab" * 3000 + RANDOM_KEY, "abc" * 40]
    input_df = make_dataframe(
        spark, "candidate STRING", [(text,) for text in candidates]
    )
    entropy_col = secret_scan.max_window_entropy(
        col("candidate"), characters, threshold
    )
    for text, actual in input_df.select("candidate", entropy_col).collect():
        entropies = [
            brute_force.entropy(text[i : i + size]) for i in range(len(text) - size + 1)
        ]
        expected = next(
            (entropy for entropy in entropies if entropy >= threshold), max(entropies)
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_entropy_scan_detects_unknown_key_formats_and_respects_allow_list(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "getQuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/jvm/temurin-17-jdk/x86_64/bin",
        "123e4567-e89b-42d3-a456-9266f4174c0d",
        "31415926535897932384626433832795"[:28],
        f"EXAMPLE{RANDOM_KEY}",
        "a1" * 15,
    ]
    padded_key = f"{'0a' * 10}{RANDOM_KEY}{'_' * 200}"
    rows = [
        (1, f"é {RANDOM_KEY}."),
        (2, padded_key),
        (3, HEX_KEY.upper()),
        (4, " ".join(non_secrets)),
    ]
    assert collect_spans_by_id(secret_scan.find_secrets(documents(spark, rows))) == {
        1: [("entropy_base64", 2, 26)],
        2: [("entropy_base64", 0, len(padded_key))],
        3: [("entropy_hex", 0, 32)],
        4: [],
    }
    allow_listed_df = secret_scan.find_secrets(
        documents(spark, [(1, HEX_KEY)]), allow_list=["9f86.*"]
    )
    assert collect_spans_by_id(allow_listed_df) == {1: [("hex", 0, 32)]}


def test_detects_random_keys_with_and_without_prefix(spark):
    rng = random.Random(8)
    lower_alnum = string.ascii_lowercase + string.digits
    key_formats = [
        ("0123456789ABCDEF", 32),
        (string.ascii_uppercase + "234567", 32),
        *(
            (alphabet, size)
            for alphabet in (lower_alnum, lower_alnum.upper())
            for size in (24, 32)
        ),
    ]
    cases = [
        (prefix, *key_format)
        for prefix in ("", "key=", "sk_")
        for key_format in key_formats
    ]
    rows = [
        (case_id, f"é {prefix}{''.join(rng.choices(alphabet, k=size))}")
        for case_id, (prefix, alphabet, size) in enumerate(cases)
        for _ in range(200)
    ]
    detection_counts = dict.fromkeys(cases, 0)
    for case_id, spans in secret_scan.find_secrets(documents(spark, rows)).collect():
        prefix, _, size = cases[case_id]
        start = 2 + len(prefix)
        detection_counts[cases[case_id]] += any(
            s.start <= start and s.end == start + size for s in spans
        )
    assert {
        case: count for case, count in detection_counts.items() if count < 196
    } == {}


def test_each_key_in_a_longer_candidate_is_reported_once_and_redacted(spark):
    key = "A1B2C3D4E5" * 3
    rows = [
        (1, f"é sk_{key}/key={key}_old"),
        (2, f"{'a1' * 15}_Donaudampfschifffahrtsbehoerde"),
    ]
    input_df = documents(spark, rows)
    assert collect_spans_by_id(secret_scan.find_secrets(input_df)) == {
        1: [("entropy_hex", 5, 35), ("entropy_hex", 40, 70)],
        2: [],
    }
    redacted_df = secret_scan.redact_secrets(input_df).select("doc_id", "text")
    assert_same_rows(redacted_df, [(1, "é sk_[SECRET]/key=[SECRET]_old"), rows[1]])


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{HEX_KEY}" and\n{RANDOM_KEY}'),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    input_df = documents(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    redacted_df = secret_scan.redact_secrets(input_df)
    expected_text = 'é token = "[SECRET]" and\n[SECRET]'
    assert redacted_df.dtypes == input_df.dtypes
    assert_same_rows(
        redacted_df.select("text", "n_chars", "redacted"),
        [
            (expected_text, len(expected_text), "extra"),
            *[("clean", -1, "extra")] * 2,
            (None, -1, "extra"),
        ],
    )
    assert secret_scan.redact_secrets(documents(spark, [])).collect() == []
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []

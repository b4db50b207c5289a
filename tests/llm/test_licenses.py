"""Tests for license detection on a synthetic file tree."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from firstlight.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from firstlight.llm.licenses import MIN_COSINE, UNKNOWN, match_templates, scan_licenses
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpora import generate_text

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"

MIT_FILE = """MIT License

Copyright (c) 2024 Example Ltd

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.
"""
APACHE_HEADER = """/*
 * Copyright 2024 Example Ltd. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
class Basket {}
"""
BSD_FILE = """Copyright (c) Example Ltd
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission.
"""
LESSER_GPL_HEADER = """
# This library is free software; you can redistribute it and/or modify it under
# the terms of the GNU Lesser General Public License as published by the Free Software Foundation;
# either version 2.1 of the License, or (at your option) any later version.
"""


def test_licenses_are_detected_and_inherited_from_parent_directories(spark):
    text_with_notice = f"{generate_text(1, 20_000)}\nLICENSED UNDER CC BY-NC 4.0!!\n{generate_text(2, 50)}"
    inherited_from_root = ("MIT", "inherited", "shop/LICENSE")
    files = [
        ("shop/LICENSE", MIT_FILE, ("MIT", "license_file", "shop/LICENSE")),
        ("shop/a/b/c/deep.py", "print(1)", inherited_from_root),
        ("shop/a/b/c/deep.py", "print(1)", inherited_from_root),
        ("/shop//empty", "", inherited_from_root),
        ("shop/null", None, inherited_from_root),
        (
            "shop/chat.txt",
            "My driving license ran out, so I have no rights to the car.",
            inherited_from_root,
        ),
        (
            "shop/Basket.java",
            APACHE_HEADER,
            ("Apache-2.0", "header", "shop/Basket.java"),
        ),
        (
            "shop/long.txt",
            text_with_notice,
            ("CC-BY-NC-4.0", "header", "shop/long.txt"),
        ),
        ("shop/lib.py", LESSER_GPL_HEADER, ("LGPL-2.1", "header", "shop/lib.py")),
        (
            "shop/two/COPYING",
            BSD_FILE,
            ("BSD-2-Clause", "license_file", "shop/two/COPYING"),
        ),
        ("shop/two/src/x.c", "", ("BSD-2-Clause", "inherited", "shop/two/COPYING")),
        ("shop/twofold/x.c", "", inherited_from_root),
        (
            "b/licence.md",
            BSD_FILE + BSD_THIRD_CLAUSE,
            ("BSD-3-Clause", "license_file", "b/licence.md"),
        ),
        (
            "shop/own/LICENSE",
            "Ask us first.",
            (UNKNOWN, "license_file", "shop/own/LICENSE"),
        ),
        ("shop/own/x.c", "", (UNKNOWN, "inherited", "shop/own/LICENSE")),
        ("tie/LICENSE-B", MIT_FILE, ("MIT", "license_file", "tie/LICENSE-B")),
        ("tie/LICENSE-A", MIT_FILE, ("MIT", "license_file", "tie/LICENSE-A")),
        ("tie/x.c", "", ("MIT", "inherited", "tie/LICENSE-A")),
        ("other/x.c", "int x;", (None, None, None)),
        (None, "All rights reserved.", (ALL_RIGHTS_RESERVED, "header", None)),
        (None, None, (None, None, None)),
    ]
    input_df = make_dataframe(
        spark, FILES_SCHEMA, [(None, path, text) for path, text, _ in files]
    )
    clashing_df = input_df.withColumns(
        dict.fromkeys(["license", "match", "directory", "file"], lit(0))
    )
    result_df = scan_licenses(clashing_df).select(
        "path", "license", "evidence", "evidence_path"
    )
    assert_same_rows(result_df, [(path, *expected) for path, _, expected in files])


def test_cosine_similarity_matches_reference_tf_idf(spark):
    templates = [("one", "free to use, free to share"), ("two", "not free")]
    text = "Quite free to use; not to sell."

    def count_terms(passage: str) -> Counter:
        words = re.findall(r"\w+", passage.lower())
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(passage: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, count in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(text).get(term, 0)
        for term, weight in compute_tf_idf(templates[0][1]).items()
    )
    passages_df = make_dataframe(
        spark, "passage BIGINT, text STRING", [(1, text), (2, "nothing alike")]
    )
    (row,) = match_templates(passages_df, templates, min_cosine=0.1).collect()
    assert (row.match.license, row.match.cosine) == ("one", pytest.approx(cosine))


def test_detects_all_templates_and_notices_without_legal_keywords(spark):
    files = [
        ("shop/LICENSE", MIT_FILE, "MIT", "license_file"),
        ("shop/photo.txt", "Available under CC BY-NC 4.0", "CC-BY-NC-4.0", "header"),
        ("shop/art/LICENSE", "CC BY-NC 4.0", "CC-BY-NC-4.0", "license_file"),
        ("shop/art/x.svg", "", "CC-BY-NC-4.0", "inherited"),
        ("shop/manual.txt", "2.1\nFilling the basket", "MIT", "inherited"),
        ("brief.txt", "Kommst du?\nMit.", None, None),
        ("README", "# Terms\n\nMIT", "MIT", "header"),
        ("terse/LICENSE", "mit", "MIT", "license_file"),
        *(
            (f"{i}.txt", text, name, "header")
            for i, (name, text) in enumerate(TEMPLATES)
        ),
    ]
    input_df = make_dataframe(
        spark, FILES_SCHEMA, [(None, path, text) for path, text, *_ in files]
    )
    result_df = scan_licenses(input_df).select("path", "license", "evidence")
    assert_same_rows(result_df, [(path, *expected) for path, _, *expected in files])


def test_detects_notices_inline_with_copyright_holder_or_prose(spark):
    prefix, suffix = (generate_text(seed, 80).replace("\n", " ") for seed in (3, 4))
    cases = [
        ("MIT", "Copyright 2020 Acme Inc. Released under the MIT License."),
        (ALL_RIGHTS_RESERVED, "Copyright 2024 Example Ltd. All rights reserved."),
        (
            "MIT",
            "Example Ltd, all rights reserved, released under the MIT License by its owners",
        ),
        ("ISC", f"{prefix} Released under the\nISC License {suffix}"),
        ("CC-BY-NC-4.0", f"{prefix} available under CC BY-NC 4.0 {suffix}"),
        *((name, f"{prefix} {text.rstrip('.')} {suffix}") for name, text in TEMPLATES),
        (
            None,
            "I studied at MIT, and the MIT campus is where my driving license ran out.",
        ),
        (
            None,
            "We respect all rights of the tenants. See section 2.1. Version 2.0 is out.",
        ),
    ]
    input_df = make_dataframe(
        spark, FILES_SCHEMA, [(i, None, text) for i, (_, text) in enumerate(cases)]
    )
    result_df = scan_licenses(input_df).select("doc_id", "license")
    assert_same_rows(result_df, [(i, name) for i, (name, _) in enumerate(cases)])


def enumerate_passages(text: str) -> list[tuple[str, bool]]:
    paragraphs = text.split("\n\n")
    words = re.findall(r"\w+", text)
    paragraph_runs = [
        " ".join(paragraphs[i : i + n])
        for i in range(len(paragraphs))
        for n in range(1, 6)
    ]
    window_sizes = {len(re.findall(r"\w+", template)) for _, template in TEMPLATES}
    windows = [
        " ".join(words[i : i + n])
        for n in window_sizes
        for i in range(len(words) - n + 1)
    ]
    return [(p, False) for p in [*text.split("\n"), *paragraph_runs]] + [
        (p, True) for p in windows
    ]


@pytest.mark.parametrize("min_cosine", [0.3, MIN_COSINE])
def test_scan_matches_exhaustive_passage_scoring(spark, min_cosine):
    rng = random.Random(7)

    def make_random_fragment() -> str:
        words = rng.choice(
            [rng.choice(TEMPLATES)[1]] * 3 + [generate_text(rng.randrange(99), 4)]
        ).split()
        excerpt = words[rng.randrange(len(words)) // 2 :][: rng.randint(1, len(words))]
        return " ".join(excerpt) + rng.choice([" ", "\n", "\n\n"])

    texts = [
        "".join(make_random_fragment() for _ in range(rng.randint(1, 5)))
        for _ in range(150)
    ]
    rows = [
        (i, *passage)
        for i, text in enumerate(texts)
        for passage in enumerate_passages(text)
    ]
    indexed_rows = [(passage_id, *row) for passage_id, row in enumerate(rows)]
    schema = "passage BIGINT, doc_id BIGINT, text STRING, is_window BOOLEAN"
    passages_df = make_dataframe(spark, schema, indexed_rows)
    expected = (
        match_templates(passages_df, TEMPLATES, min_cosine)
        .join(passages_df, "passage")
        .groupBy("doc_id")
        .agg(F.min("match").alias("match"))
        .select("doc_id", "match.license", "match.cosine")
        .collect()
    )
    input_df = make_dataframe(
        spark, FILES_SCHEMA, [(i, None, text) for i, text in enumerate(texts)]
    )
    result_df = scan_licenses(input_df, min_cosine=min_cosine).filter(
        "license IS NOT NULL"
    )
    assert 30 < len(expected) < len(texts)
    assert_same_rows(result_df.select("doc_id", "license", "cosine"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, FILES_SCHEMA, [])).collect() == []

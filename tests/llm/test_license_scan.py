"""Test license detection on real license texts and against brute-force template matching."""

import random
import textwrap

from siltgate.llm.license_scan import detect_licenses
from siltgate.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    uses_python_worker,
    sliding_windows,
    words,
)
from tests.support import bag

FULL_TEXT = dict(reversed(TEMPLATES))


def test_identifies_notices_headers_and_full_license_texts(spark):
    header = textwrap.indent(FULL_TEXT["Apache-2.0"], "# ", lambda _: True)
    cases = {
        f"MIT License\n\nCopyright (c) 2020 A. Person\n{FULL_TEXT['MIT']}": "MIT",
        FULL_TEXT["BSD-2-Clause"].upper(): "BSD-2-Clause",
        textwrap.fill(FULL_TEXT["BSD-3-Clause"], 60): "BSD-3-Clause",
        f"{header}\n{generate_text(0, 900)}": "Apache-2.0",
        f"{generate_text(1, 99)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 99)}": "CC-BY-NC-4.0",
        f"{generate_text(3, 40)}. Released under the MIT License. {generate_text(4, 40)}": "MIT",
        f"{generate_text(5, 9)}! Licensed under the Apache\nLicense, Version 2.0. Enjoy it": "Apache-2.0",
        "Home | About us | Licensed under CC BY-SA 4.0 | Contact": "CC-BY-SA-4.0",
        "licenced under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Copyright © 2021 Some Firm. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Nobody here knows whether the MIT License allows that.": None,
    }

    result = detect_licenses(documents(spark, enumerate(cases)))

    assert not uses_python_worker(result)
    assert [row.license for row in sorted(result.collect())] == list(cases.values())


def test_detects_multiline_licenses_without_surrounding_blank_lines(spark):
    def wrap_license(name, width):
        return textwrap.fill(
            " ".join(FULL_TEXT[name].split()), width, break_long_words=False
        )

    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MIT",
        "ISC",
        "Apache-2.0",
        "MPL-2.0",
        "GPL-3.0",
    ]
    cases = [
        (wrap_license(name, width), [name]) for name in names for width in (30, 72)
    ]
    cases += [
        (
            f"{wrap_license('BSD-3-Clause', 60)}\n{wrap_license('BSD-2-Clause', 60)}",
            names[:2],
        ),
        ("Released under\nthe MIT\nLicense", ["MIT"]),
    ]
    texts = [
        f"{generate_text(1, 400)}\n{passage}\n{generate_text(2, 400)}"
        for passage, _ in cases
    ]

    result = sorted(detect_licenses(documents(spark, enumerate(texts))).collect())

    for row, (_, expected) in zip(result, cases, strict=True):
        assert row[1:] == (expected[0], 1.0, expected)


def test_detects_multi_sentence_license_within_a_line(spark):
    text = f"{generate_text(1, 300)}. {' '.join(FULL_TEXT['BSD-3-Clause'].split())} {generate_text(2, 300)}"

    result = detect_licenses(documents(spark, [(1, text)])).first()

    assert (result.license, result.dice) == ("BSD-3-Clause", 1.0)


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    source_words = generate_text("terms", 60).split()
    templates = [
        (f"L{size:02}", " ".join(source_words[:size]))
        for size in (3, 8, 12, 20, 30, 45, 60)
    ]
    templates += [("A-tie", templates[3][1]), ("blank", "")]
    lengths = [rng.randint(2, 60) for _ in range(150)]
    texts = [
        replace_words(
            " ".join(source_words[:length]), rng.sample(range(length), length // 12)
        )
        for length in lengths
    ]

    def find_best_match(text):
        doc_bigrams = set(sliding_windows(words(text), 2))
        candidates = (
            (name, set(sliding_windows(words(template), 2)))
            for name, template in templates
        )
        neg_dice, name = min(
            (-2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)), n)
            for n, bigrams in candidates
        )
        return (name, -neg_dice, [name]) if neg_dice <= -0.8 else (None, None, [])

    result = detect_licenses(documents(spark, enumerate(texts)), templates)

    assert bag(result) == bag(
        (doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)
    )


def test_edge_case_rows_match_no_license(spark, no_documents):
    result = detect_licenses(documents(spark, EDGE_CASE_ROWS))

    assert bag(result) == bag((doc_id, None, None, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert detect_licenses(no_documents).isEmpty()

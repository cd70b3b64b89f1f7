import random
import re
import textwrap
from fractions import Fraction
from itertools import pairwise

from deskpulse.llm.license_templates import standard_templates
from deskpulse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def extract_bigrams(text: str | None) -> list[tuple]:
    return list(pairwise(re.findall(r"[^\W_]+", (text or "").lower())))


def bigrams(text: str | None) -> set[tuple]:
    return set(extract_bigrams(text))


def brute_force_window_matches(
    text: str, templates: list[tuple], threshold: Fraction
) -> list[tuple]:
    """Compare every template at every offset, without blocking, and return the best match per overlapping region."""
    text_bigrams, matches = extract_bigrams(text), []
    for name, template_bigrams in (
        (name, extract_bigrams(template)) for name, template in templates if name
    ):
        for start in range(-len(template_bigrams), len(text_bigrams)):
            hits = [
                pos
                for pos in range(len(text_bigrams))
                if 0 <= pos - start < len(template_bigrams)
                and text_bigrams[pos] in template_bigrams
            ]
            if any(
                text_bigrams[pos] == template_bigrams[pos - start]
                and template_bigrams.count(text_bigrams[pos]) == 1
                for pos in hits
            ):
                overlap = len({text_bigrams[pos] for pos in hits})
                dice = Fraction(
                    2 * overlap,
                    overlap
                    + len(template_bigrams)
                    - len(hits)
                    + len(set(template_bigrams)),
                )
                matches += (
                    [(hits[0], hits[-1], (-overlap, -dice, name))]
                    if dice > threshold
                    else []
                )
    best_matches, region_end = [], -1
    for first, last, match in sorted(matches):
        best_matches.append(
            match if first > region_end else min(best_matches.pop(), match)
        )
        region_end = max(region_end, last)
    return [(dice, overlap, name) for overlap, dice, name in best_matches]


def brute_force_passage_match(
    text: str, templates: list[tuple], threshold: Fraction
) -> tuple:
    """Compare every passage with every template, without size filtering."""
    matches = brute_force_window_matches(text, templates, threshold)
    for passage_bigrams in map(bigrams, {text, *text.split("\n"), *text.split("\n\n")}):
        candidates = [
            (
                -Fraction(
                    2 * len(passage_bigrams & template_bigrams),
                    len(passage_bigrams) + len(template_bigrams),
                ),
                -len(passage_bigrams & template_bigrams),
                name,
            )
            for name, template in templates
            if name and (template_bigrams := bigrams(template))
        ]
        matches += [min(candidates)] if -min(candidates)[0] >= threshold else []
    best_match = (min(matches)[2], float(-min(matches)[0])) if matches else (None, None)
    return *best_match, sorted({name for _, _, name in matches})


def test_size_filtering_does_not_drop_matches(spark):
    rng = random.Random(0)

    def generate_word_sequence() -> str:
        return " ".join(f"w{i}" for i in range(rng.randrange(6), rng.randrange(6, 30)))

    templates = [(f"L{i % 4}", generate_word_sequence()) for i in range(6)]
    templates += [("one", "word"), ("no", None), (None, "w1 w2")]
    texts = [
        generate_word_sequence()
        + rng.choice(["\n", "\n\n", ", "])
        + generate_word_sequence().upper()
        for _ in range(150)
    ]
    result_df = scan_licenses(
        documents(spark, texts),
        spark.createDataFrame(templates, "license string, text string"),
    )
    assert [tuple(row)[1:] for row in collect_sorted_by_id(result_df)] == [
        brute_force_passage_match(text, templates, Fraction(4, 5)) for text in texts
    ]


def test_each_standard_template_matches_its_own_license(spark):
    names, texts = zip(*standard_templates())
    assert [
        (row.license, row.dice)
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ] == [(n, 1) for n in names]


def test_detects_licenses_embedded_in_text(spark):
    filler = prose(random.Random(2), 400)
    license_texts = dict(reversed(list(standard_templates())))
    # The notices and copyright holder are fictional test data.
    acme_license = license_texts["BSD-3-Clause"].replace(
        "the copyright holder", "Acme Inc."
    )
    cases = {
        "Copyright 2020 Acme Inc. Released under the MIT License.": ["MIT"],
        f"{filler} Released under the MIT License. Released under the ISC License. {filler}": [
            "ISC",
            "MIT",
        ],
        f"{filler} This work is licensed under CC-BY-NC-SA-4.0 {filler}": [
            "CC-BY-NC-SA-4.0"
        ],
        f"{filler} This work is licensed under a contract with Acme. {filler}": [],
        textwrap.fill(f"{filler} {license_texts['MIT']} {filler}"): ["MIT"],
        textwrap.fill(f"{filler} {license_texts['BSD-2-Clause']} {filler}"): [
            "BSD-2-Clause"
        ],
        textwrap.fill(f"{filler} {acme_license} {filler}"): ["BSD-3-Clause"],
        re.sub(r"\n(?=\d)", "\n\n", acme_license): ["BSD-3-Clause"],
    }
    assert [
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(documents(spark, list(cases))))
    ] == list(cases.values())
    assert acme_license.startswith("Redistribution and use in source and binary forms")


def test_handles_notices_headers_and_edge_case_rows(spark):
    filler = prose(random.Random(1), 20_000)
    mit_text = next(
        text for name, text in standard_templates() if name == "MIT"
    ).replace("hereby ", "")
    # The source file and copyright holder are fictional test data.
    header = "".join(
        f"# {line}\r\n" for line in f"Copyright 2020 Nobody\n\n{mit_text}\n".split("\n")
    )
    cases = {
        header + filler: ["MIT"],
        f"{filler}\nLICENSED UNDER cc by-nc 4.0\n{filler}\n(Released under ISC)": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "The driving license was released under the old rules of the MIT campus.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    documents_df = table(
        spark,
        "documents",
        [
            *enumerate(cases),
            (0, header + filler),
            (None, "SPDX-License-Identifier: ISC"),
        ],
    )
    result_df = scan_licenses(
        with_conflicting_columns(documents_df, "license", "dice", "size", "bigram")
    )
    assert [row.licenses for row in collect_sorted_by_id(result_df)] == [
        ["MIT"],
        *cases.values(),
        ["ISC"],
    ]
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_physical_plan(result_df)
    )

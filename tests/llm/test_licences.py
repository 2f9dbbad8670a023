"""Test licence detection in synthetic text, and the pruned scan against brute-force window scoring."""

import random
import textwrap
import time
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from gavelwatch.llm import jobs
from gavelwatch.llm.licence_templates import (
    LICENCE_TEXTS,
    STANDARD_TEMPLATES,
    LicenceTemplate,
)
from gavelwatch.llm.licences import scan_licences
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import get_physical_plan


def run_licence_scan(spark, texts, *args):
    return [
        row[1:]
        for row in sorted(
            scan_licences(documents(spark, list(enumerate(texts))), *args).collect()
        )
    ]


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(n, 60)}\n{text.upper()}\n{generate_text(-n, 60)}"
        for n, (_, text, _) in enumerate(STANDARD_TEMPLATES)
    ]
    assert run_licence_scan(spark, texts) == [
        (licence, 1.0, [licence]) for licence, *_ in STANDARD_TEMPLATES
    ]


def test_known_examples(spark):
    rewrapped = textwrap.fill(
        LICENCE_TEXTS["MIT"].replace("THE AUTHORS", "EXAMPLE LTD"), 30
    )
    actual = run_licence_scan(
        spark,
        [
            "Code released under the MIT licence",
            "Copyright 2020 Example. All rights reserved. Licensed under CC BY-SA 4.0. Other words follow here.",
            f"{generate_text(1, 30_000)} Licensed under the Apache\nLicense, Version 2.0.",
            "The MIT campus has a license to serve all, and rights of way are reserved.",
            f"{generate_text(2, 500)}\n{rewrapped}\n{generate_text(3, 500)}",
        ],
    )
    assert actual[:4] == [
        ("MIT", 1.0, ["MIT"]),
        ("CC-BY-SA-4.0", 1.0, ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"]),
        ("Apache-2.0", 1.0, ["Apache-2.0"]),
        (None, None, []),
    ]
    assert actual[4] == ("MIT", pytest.approx(0.97, abs=0.02), ["MIT"])


def test_detection_requires_matching_name_and_version(spark):
    notice = "This project is licensed under the terms of the {}."
    header = LICENCE_TEXTS["GPL-2.0"]
    page_break = "\nExample Manual, second edition, printed on recycled paper\nPage 12 of 300\nAppendix on the parts\n"
    cases = {
        notice.format("GPL"): ["LicenseRef-GPL"],
        notice.format("AGPLv3"): ["AGPL-3.0"],
        notice.format("Unlicense"): ["Unlicense"],
        notice.format("BSD 4-Clause License"): ["BSD-4-Clause"],
        notice.format("Zlib License"): [],
        "One such licence is the GNU Affero General Public License, version 3.": [],
        notice.format("Apache License, Version 1.1"): [],
        header.replace("GNU General", "GNU Library General").replace(
            "program", "library"
        ): ["LGPL-2.0"],
        header.replace("version 2 of the License", "version 1"): ["GPL-1.0"],
        header.replace("version 2", "version 9"): [],
        "The source code of this tool is released under the MIT License, see the file for details.": [
            "MIT"
        ],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nthis or that": [
            "Apache-2.0",
            "ISC",
            "MIT",
        ],
        " ".join([generate_text(1, 400), LICENCE_TEXTS["MIT"], generate_text(2, 400)])
        .replace(".", "")
        .replace("\n", " "): ["MIT"],
        generate_text(1, 400)
        + LICENCE_TEXTS["MIT"].replace(
            "THE SOFTWARE IS", f"{page_break}THE SOFTWARE IS"
        ): ["MIT"],
    }
    assert [row[2] for row in run_licence_scan(spark, list(cases))] == list(
        cases.values()
    )


def test_full_licence_outranks_notice_with_higher_similarity(spark):
    text = "Copyright Example. All rights reserved." + LICENCE_TEXTS[
        "BSD-3-Clause"
    ].replace("holder", "owner")
    [(licence, dice, licences)] = run_licence_scan(spark, [text])
    assert (licence, licences) == (
        "BSD-3-Clause",
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    ) and dice < 1


def test_detects_long_custom_template_across_numbered_headings(spark, tmp_path):
    # Synthetic licence whose clauses are separated by three single-word sentences.
    terms = "\n".join(
        f"{section}.\nSection.\n(a)\n{generate_text(500 + section, 120)}"
        for section in range(1, 16)
    )
    (tmp_path / "Example-1.0.txt").write_text(terms)
    texts = [
        f"{generate_text(1, 3000)}\n{part}\n{generate_text(2, 3000)}"
        for part in (terms, terms[: len(terms) // 2])
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )
    result_df = jobs.scan_licences(spark, data_dir, templates_dir=str(tmp_path))
    assert sorted(result_df.collect()) == [
        (0, "Example-1.0", pytest.approx(1, abs=0.01), ["Example-1.0"]),
        (1, None, None, []),
    ]


def test_detects_licences_separated_by_long_word_list(spark):
    word_list = generate_text(4, 400, line_words=1)
    [(_, _, licences)] = run_licence_scan(
        spark, [f"{LICENCE_TEXTS['MIT']}\n{word_list}\n{LICENCE_TEXTS['BSD-2-Clause']}"]
    )
    assert {"MIT", "BSD-2-Clause"} <= set(licences)


@pytest.mark.parametrize("separator", ["\n", "\n\nCopyright 2020 Example\n\n"])
def test_detects_all_consecutive_licences(spark, separator):
    groups = [*permutations(LICENCE_TEXTS, 2), list(LICENCE_TEXTS) * 3]
    actual = run_licence_scan(
        spark,
        [separator.join(LICENCE_TEXTS[name] for name in group) for group in groups],
    )
    assert [row[1:] for row in actual] == [
        (1.0, sorted(set(group))) for group in groups
    ]


def test_window_spanning_two_similar_licences_suppresses_neither(spark):
    # These synthetic edits leave the end of the first licence and the start of the second unchanged.
    first = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("source code", "the Example sources")
        .replace("holder", "owner")
    )
    second = LICENCE_TEXTS["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "EXAMPLE AUTHOR")
    [(_, _, licences)] = run_licence_scan(
        spark, [f"{first}\n{second}\n{generate_text(1, 500)}"]
    )
    assert licences == ["BSD-2-Clause", "BSD-3-Clause"]


def test_detects_licence_with_embedded_notice(spark):
    text = LICENCE_TEXTS["MIT"].replace(
        "THE SOFTWARE IS", "All rights reserved. THE SOFTWARE IS"
    )
    [(_, _, licences)] = run_licence_scan(
        spark, [f"{text}\n{LICENCE_TEXTS['BSD-3-Clause']}"]
    )
    assert licences == ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved", "MIT"]


def test_scans_ten_thousand_notices_within_time_limit(spark):
    start_time = time.monotonic()
    actual = run_licence_scan(
        spark, ["All rights reserved.\n" * 10_000 + LICENCE_TEXTS["GPL-3.0"]]
    )
    assert (
        actual == [("GPL-3.0", 1.0, ["GPL-3.0", "LicenseRef-All-Rights-Reserved"])]
        and time.monotonic() - start_time < 30
    )


def brute_force_licence_matches(words, templates, threshold):
    """Score every window against every template and select the best set of compatible matches."""
    templates = sorted(
        templates, key=lambda template: (-len(template.text.split()), template.licence)
    )
    bags = [Counter(pairwise(template.text.split())) for template in templates]
    bigrams = list(pairwise(words))
    families = [{index} for index in range(len(bags))]
    for i, j in combinations(range(len(bags)), 2):
        if 4 * (bags[i] & bags[j]).total() >= bags[i].total() + bags[j].total():
            for member in (merged := families[i] | families[j]):
                families[member] = merged

    candidates = []
    spans = list(combinations(range(len(bigrams) + 1), 2))
    for index, (template, bag) in enumerate(zip(templates, bags, strict=True)):
        overlap = {
            (start, stop): (bag & Counter(bigrams[start:stop])).total()
            for start, stop in spans
        }
        dice = {
            (start, stop): 2 * overlap[start, stop] / (stop - start + bag.total())
            for start, stop in spans
        }
        for (start, stop), score in dice.items():
            neighbours = [
                (start - 1, stop),
                (start + 1, stop),
                (start, stop - 1),
                (start, stop + 1),
            ]
            has_required_bigrams = all(
                tuple(marker.split()) in bigrams[start:stop]
                for marker in template.marks
            )
            if (
                score >= max(threshold, *(dice.get(span, 0) for span in neighbours))
                and has_required_bigrams
            ):
                family = min(families[index])
                margin = min((stop - start) // 10, 2)
                weight = (
                    round(
                        10**6
                        * (
                            2 * overlap[start, stop]
                            - threshold * (stop - start + bag.total())
                        )
                    )
                    + 1
                )
                match = (overlap[start, stop], score, -index, template.licence)
                candidates.append(
                    (
                        (family, stop - 1 - margin),
                        index,
                        (family, start + margin),
                        weight,
                        match,
                    )
                )

    solutions = [((-1, 0), 0, [])]
    for end, _, start, weight, match in sorted(candidates):
        _, previous_weight, selected = max(
            (solution for solution in solutions if solution[0] < start),
            key=lambda solution: solution[1],
        )
        solutions.append((end, previous_weight + weight, [*selected, match]))
    selected = max(solutions, key=lambda solution: solution[1])[2]
    return (
        (max(selected)[3], max(selected)[1], sorted({match[3] for match in selected}))
        if selected
        else (None, None, [])
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_scan_matches_brute_force_on_mixed_text(spark, threshold):
    rng = random.Random(1)
    template_words = [
        rng.choices(letters, k=rng.randint(2, 22)) for letters in ["abc", "abcdefg"] * 5
    ]
    templates = [
        LicenceTemplate(
            f"L{i}", " ".join(words), (" ".join(words[-2:]),) * (i % 3 == 0)
        )
        for i, words in enumerate(template_words)
    ]

    def generate_passage():
        edited = [
            word if rng.random() < 0.93 else "x" for word in rng.choice(template_words)
        ]
        return rng.choice(
            [edited, edited, rng.choices("abcdxyz", k=rng.randint(0, 15))]
        )

    texts = [
        generate_passage() + generate_passage() + generate_passage() for _ in range(60)
    ]
    expected = [
        brute_force_licence_matches(words, templates, threshold) for words in texts
    ]
    assert (
        run_licence_scan(spark, list(map(" ".join, texts)), templates, threshold)
        == expected
    )
    assert sum(len(row[2]) > 1 for row in expected) > 15


def test_rejects_empty_templates_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No licence texts"):
        jobs.scan_licences(spark, str(tmp_path), templates_dir=str(tmp_path))


def test_edge_cases_and_empty_inputs_have_no_matches(spark):
    actual = scan_licences(documents(spark, make_edge_case_rows())).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], None, None, []) for row in make_edge_case_rows()
    )
    assert run_licence_scan(spark, []) == [] and run_licence_scan(
        spark, ["All rights reserved."], []
    ) == [(None, None, [])]


def test_job_detects_sample_notices_without_python_udf_or_shuffle(spark, small_dir):
    result_df = jobs.scan_licences(spark, small_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    notices_df = spark.read.parquet(f"{small_dir}/documents.parquet").filter(
        "text RLIKE 'icense|rights reserved'"
    )
    assert {row.doc_id for row in result_df.collect() if row.licence} == {
        row.doc_id for row in notices_df.collect()
    }

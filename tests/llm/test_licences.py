"""Tests for licence scanning, checked against comparing every passage and span with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tenurescope.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENCE_TITLES,
    LicenceTemplate,
    load_licence_text,
)
from tenurescope.llm.licences import scan_licences
from tenurescope.llm.queries import licence_findings, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows, collect_tuples

RUN_ON_TEMPLATES = [template for template in TEMPLATES if template.runs_on]
FULL_TEXTS = {
    template.licence: template.text
    for template in sorted(RUN_ON_TEMPLATES, key=lambda t: len(t.text))
}


def bigrams(text):
    normalised = text.lower().replace("licence", "license").replace("gplv", "gpl ")
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", normalised)
    return list(
        pairwise(w.removesuffix(".0") for w in words if w not in ("v", "version"))
    )


def collect_licences(spark, texts):
    scanned_df = scan_licences(documents(spark, enumerate(texts)))
    return [
        row[1:]
        for row in collect_sorted_rows(
            scanned_df.select("doc_id", "licence", "licences")
        )
    ]


def brute_force_best_licence(text, templates, threshold):
    def score_match(passage_bigrams, template):
        licence, template_bigrams, required_bigrams, _ = template
        overlap = len(passage_bigrams & set(template_bigrams)) * (
            required_bigrams <= passage_bigrams
        )
        size = len(set(template_bigrams))
        return (
            -2 * overlap / (len(passage_bigrams) + size),
            -size,
            licence,
            overlap,
            required_bigrams,
            set(template_bigrams),
        )

    def is_quoted(match, others):
        return any(
            len(match[5] & set(template_bigrams))
            >= len(match[5]) * threshold / (2 - threshold) - 1e-9
            for licence, template_bigrams, required_bigrams, _ in templates
            if licence != match[2]
            and (licence, required_bigrams) in [other[2::2] for other in others]
            if len(template_bigrams) >= 19
            and len(set(template_bigrams)) > len(match[5])
            and match[4] <= set(template_bigrams)
        )

    splits = [
        re.split(delimiter, text) for delimiter in (r"\n[^\w\n]*\n", "\n", r"[.!?]\s")
    ]
    passages = [set(bigrams(passage)) for passage in {text}.union(*splits)]
    text_bigrams, best_spans = bigrams(text), []
    spans = [
        (
            start,
            start + len(template[1]) + 1,
            score_match(set(text_bigrams[start : start + len(template[1])]), template),
        )
        for template in templates
        for start in range(len(text_bigrams) - len(template[1]) + 1)
        if template[3] and text_bigrams[start] in template[1]
    ]
    for span in sorted(span for span in spans if -span[2][0] >= threshold):
        if not best_spans or span[0] >= best_spans[-1][1]:
            best_spans.append(span)
        elif span[2] < best_spans[-1][2]:
            best_spans[-1] = span
    passage_matches = [
        min(score_match(passage_bigrams, template) for template in templates)
        for passage_bigrams in passages
    ]
    matches = [
        match
        for match in passage_matches + [span[2] for span in best_spans]
        if -match[0] >= threshold
    ]
    matches = [match for match in matches if not is_quoted(match, matches)]
    if not matches:
        return None, None, []
    best = min(
        matches, key=lambda match: (match[2] == ALL_RIGHTS_RESERVED, -match[3], match)
    )
    return best[2], -best[0], sorted({match[2] for match in matches})


def test_detects_reformatted_licence_texts_but_not_unknown_versions(spark):
    # Deliberately corrupt the texts: rewrap them as comments and drop every 40th word.
    def corrupt_text(text):
        words = [word for i, word in enumerate(text.split()) if i % 40 != 39]
        return "\n * ".join(textwrap.wrap(" ".join(words), 400))

    texts = [load_licence_text(licence) for licence in LICENCE_TITLES]
    version_pattern = re.compile(r"(?i)((?:version|v\.|CC0)\s+|LICENSE-)[0-9.]*[0-9]")
    unknown_version_texts = [
        version_pattern.sub(r"\g<1>7.5", text)
        for text in texts
        if version_pattern.search(text)
    ]
    embedded_text = (
        f"{text_of(generate_words(1, 9000))}\n\n{load_licence_text('LGPL-2.1')}"
    )
    assert collect_licences(
        spark,
        [*texts, *map(corrupt_text, texts), embedded_text, *unknown_version_texts],
    ) == [
        *[
            (licence, [licence])
            for licence in [*LICENCE_TITLES, *LICENCE_TITLES, "LGPL-2.1"]
        ],
        *[(None, [])] * 10,
        # The older Mozilla licence ends with an "all rights reserved" notice.
        *[(ALL_RIGHTS_RESERVED, [ALL_RIGHTS_RESERVED]), (None, [])],
    ]


def test_detects_spdx_tags_and_common_notices(spark):
    cc_by_prefix = "This work is licensed under a Creative Commons Attribution"
    holder_pattern = re.compile("(?i)the copyright\\s+holders?")
    expected_by_text = {
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "/* SPDX-License-Identifier: (ISC OR GPL-2.0+ OR MIT) */": [
            "GPL-2.0",
            "ISC",
            "MIT",
        ],
        f"{cc_by_prefix}-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        f"{cc_by_prefix}-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        f"{cc_by_prefix} 2.5 Generic License.": ["CC-BY-2.5"],
        "Photo by a friend, shared under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "See https://creativecommons.org/licenses/by-nd/2.0/ for the terms": [
            "CC-BY-ND-2.0"
        ],
        "The tool is available under the GPLv3, as ever.": ["GPL-3.0"],
        "Name: tool\nLicense: BSD-3-Clause\nHome: none": ["BSD-3-Clause"],
        **{
            holder_pattern.sub("Nobody", FULL_TEXTS[f"BSD-{n}-Clause"]): [
                f"BSD-{n}-Clause"
            ]
            for n in "234"
        },
        f"{cc_by_prefix}-NonCommercial 5.0 International License.": [],
        "This work is licensed under the GNU General Public License, version 4.": [],
        "Licensed under the Apache License, Version 2.0.1.": [],
        "She studied under the MIT professor.": [],
    }
    reserved_text = "All rights reserved.\nMIT License"
    *results, reserved_result = collect_licences(
        spark, [*expected_by_text, reserved_text]
    )
    assert [licences for _, licences in results] == list(expected_by_text.values())
    assert reserved_result == ("MIT", [ALL_RIGHTS_RESERVED, "MIT"])


def test_licence_findings_detects_notices_in_sample_data(spark, sample):
    markers = {"Apache-2.0": "Apache License", "CC-BY-NC-4.0": "CC BY-NC 4.0"}
    markers |= {
        "GPL-3.0": "GNU General",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    rows = collect_sorted_rows(
        read_table(spark, sample(0.01), "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, ",".join(licence for licence in markers if markers[licence] in text))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            licence_findings(spark, sample(0.01)).select("doc_id", "licences")
        )
        == expected
    )


def test_distinguishes_licences_in_notices_headers_and_full_texts(spark):
    body = text_of(generate_words(1, 300))
    comment_header = "\n".join(
        f"# {line}" for line in FULL_TEXTS["GPL-2.0"].splitlines()
    )
    cases = [
        (f"{body}\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (f"{body}. LICENSED under CC-BY 4.0. {body}", ["CC-BY-4.0"]),
        (f"{comment_header}\n\n{body}", ["GPL-2.0"]),
        (
            "Copyright (c) 2031 Nobody\n" + FULL_TEXTS["MIT"].replace("\n", "\r\n"),
            ["MIT"],
        ),
        (
            "Released under the MIT licence. Released under the ISC licence.",
            ["ISC", "MIT"],
        ),
        ("She got her driving license under the old rules.", []),
    ]
    scanned_df = scan_licences(documents(spark, enumerate(text for text, _ in cases)))
    assert collect_sorted_rows(scanned_df.select("text", "licences")) == sorted(cases)


def test_detects_templates_when_wrapped_and_embedded_in_other_text(spark):
    prefix = text_of(generate_words(1, 300))
    suffix = text_of(generate_words(2, 300))
    template_texts = [template.text.strip(".\n") for template in RUN_ON_TEMPLATES]
    wrap = textwrap.TextWrapper(30, break_long_words=False).fill
    texts = [
        wrap(f"{prefix} {template_text} {suffix}") for template_text in template_texts
    ]
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(texts))).drop("text", "passage")
    )
    assert actual == [
        (doc_id, licence, 1.0, [licence])
        for doc_id, (licence, *_) in enumerate(RUN_ON_TEMPLATES)
    ]


def test_detects_all_licences_among_many_adjacent_notices(spark):
    notices = "released under the MIT licence this work is licensed under CC BY-NC 4.0 "
    padding = text_of(generate_words(1, 50))
    text = f"{padding} {notices * 3000} all rights reserved {padding}"
    result = scan_licences(documents(spark, [(1, text)])).first()
    assert result.licences == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert result.passage == "this work is licensed under cc by nc 4"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_does_not_drop_matches(spark, threshold):
    # Deliberately corrupt the template texts so that many score close to the threshold.
    rng, texts = random.Random(2), []
    selected_templates = [t for t in TEMPLATES if len(t.text) < 2000]
    selected_templates = [
        *rng.sample(selected_templates, 70),
        *[t for t in selected_templates if len(t.text) > 200][::2],
    ]
    for _, template_text, *_ in selected_templates * 3:
        drop_rate = rng.choice([0, 0.05, 0.15, 0.3])
        words = [word for word in template_text.split(" ") if rng.random() >= drop_rate]
        texts.append(
            " ".join(words + ["and", "some", "other", "words"][: rng.randrange(5)])
        )
    scanned_df = scan_licences(
        documents(spark, enumerate(texts)), selected_templates, threshold
    )
    tokenised_templates = [
        (
            licence,
            bigrams(text),
            {bigram for phrase in required_phrases for bigram in bigrams(phrase)},
            runs_on,
        )
        for licence, text, required_phrases, runs_on in selected_templates
    ]
    expected = [
        (doc_id, *brute_force_best_licence(text, tokenised_templates, threshold))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(scanned_df.select("doc_id", "licence", "dice", "licences"))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = text_of(generate_words(2, 100_000)) + "\nAll rights reserved."
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, "reserved"), *[(None, long_text)] * 2]
    scanned_df = scan_licences(add_conflicting_columns(documents(spark, rows)))
    matched_row = ("LicenseRef-All-Rights-Reserved", "All rights reserved.", "mine")
    expected = [(None, None, "mine")] * (len(EDGE_CASE_TEXTS) + 1) + [matched_row] * 2
    assert (
        collect_sorted_rows(scanned_df.select("licence", "passage", "matches"))
        == expected
    )
    assert collect_tuples(scan_licences(documents(spark, []))) == []


def test_breaks_ties_by_smallest_licence_id(spark):
    tied_templates = [
        LicenceTemplate("B", "free for all"),
        LicenceTemplate("A", "Free, for all!"),
    ]
    assert (
        scan_licences(documents(spark, [(1, "free for all")]), tied_templates)
        .first()
        .licence
        == "A"
    )


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample):
    plan = get_query_plan(scan_licences(read_table(spark, sample(0.001), "documents")))
    assert "Exchange" not in plan and "Python" not in plan

"""Tests for license scanning, checked against injected notices and a reference local alignment."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm import licenses, queries
from catchment.llm.alignment import align
from catchment.llm.license_templates import TEMPLATES, LicenseTemplate
from catchment.llm.licenses import (
    GRAM,
    MIN_COVERAGE,
    WINDOW,
    TemplateIndex,
    scan_licenses,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, MIN_COVERAGE)
MIT = TEMPLATES[0].text


def render_template(template: LicenseTemplate) -> str:
    return re.sub("[{}]", "", template.text)


def find_licenses(text: str) -> list[tuple[str, str]]:
    return [
        (match["license"], text[match["start"] : match["end"]])
        for match in TEMPLATE_INDEX.scan([text])[0]
    ]


def reference_local_alignment_score(pattern: list[int], window: list[int]) -> int:
    scores = {}
    for i, word in enumerate(pattern):
        for j in range(i, i + len(window) - len(pattern) + 1):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if word == window[j] else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    return max(scores.values())


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), min_size=12, max_size=18),
)
def test_alignment_score_is_optimal_within_band(pattern, window):
    alignment = align(np.array(pattern), np.array(window))
    assert alignment.score == reference_local_alignment_score(pattern, window)
    assert [pattern[i] for i in alignment.in_pattern] == [
        window[j] for j in alignment.in_window
    ]
    assert alignment.in_window == sorted(set(alignment.in_window))


@settings(deadline=None)
@given(
    *[
        st.lists(st.integers(-1, 50), min_size=size, max_size=8)
        for size in (GRAM + WINDOW - 1, 0, 0)
    ]
)
def test_shared_token_sequence_produces_shared_fingerprint(shared, prefix, suffix):
    assert set(winnow(np.array(shared))[1]) & set(
        winnow(np.array(prefix + shared + suffix))[1]
    )


def test_every_template_matches_its_license_with_full_coverage():
    texts = [
        f"é😀 {generate_text(n, 30)}\n{render_template(template)}\n{generate_text(-n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, text, matches in zip(
        TEMPLATES, texts, TEMPLATE_INDEX.scan(texts), strict=True
    ):
        assert [(match["license"], match["coverage"]) for match in matches] == [
            (template.license, 1.0)
        ]
        assert text[matches[0]["start"] : matches[0]["end"]] == render_template(
            template
        ).rstrip("./")


def test_ignores_case_and_comment_markers_and_edits_only_reduce_coverage():
    # Deliberately corrupt the text: replace every tenth word, delete three words and insert two.
    words = re.findall(r"\w+", MIT)
    edited = ["xq" if i % 10 == 5 else word.upper() for i, word in enumerate(words)]
    edited[100:100] = ["zork", "blip"]
    del edited[40:43]
    (match,) = TEMPLATE_INDEX.scan(
        [generate_text(1, 50) + "\n// ".join(["", *edited])]
    )[0]
    assert match["license"] == "MIT"
    assert match["coverage"] == (len(words) - 3 - edited.count("xq")) / len(words)


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Zork License.",
        "Licensed under the GNU General Public License, version 7.",
        "All seats reserved.",
        MIT[: len(MIT) // 2],
        " ".join(reversed(MIT.split())),
    ],
)
def test_near_misses_are_not_reported(text):
    assert find_licenses(text) == []


def test_matches_do_not_span_document_boundaries():
    assert (
        TEMPLATE_INDEX.scan(
            ["so All rights", "reserved so", "", "Released under", "the MIT License"]
        )
        == [[]] * 5
    )


def test_finds_all_adjacent_notices(monkeypatch):
    monkeypatch.setattr(licenses, "_POSTINGS_AT_ONCE", 50)
    notices = [
        "All rights reserved",
        MIT.rstrip("."),
        "Licensed under CC BY-NC 4.0",
    ] * 20
    assert [span for _, span in find_licenses(". ".join(notices))] == notices


def test_ties_break_by_template_order():
    index = TemplateIndex(
        [
            LicenseTemplate("first", "free to all"),
            LicenseTemplate("second", "Free, to all!"),
        ],
        1.0,
    )
    assert [match["license"] for match in index.scan(["free to all"])[0]] == ["first"]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("short", "two words")], 1.0)


def test_scans_edge_cases_without_shuffle(spark):
    long_text = f"{generate_text(2, 400_000)} All rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (50, long_text),
        (50, long_text),
    ]
    scanned = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    result = scanned.collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert [row.matches[0].end for row in result if row.licenses] == [
        19,
        len(long_text) - 1,
        len(long_text) - 1,
    ]
    assert "Exchange" not in get_executed_plan(scanned)


def test_query_finds_exactly_the_license_lines(spark, corpus):
    result = collect_by_doc_id(queries.license_scan(spark, corpus))
    for doc in read_documents(corpus):
        text = doc["text"] or ""
        expected = [
            line.rstrip(".")
            for line in text.split("\n")
            if re.search("(?i)licen|rights reserved", line)
        ]
        assert [
            text[match.start : match.end] for match in result[doc["doc_id"]].matches
        ] == expected
    assert len({name for row in result.values() for name in row.licenses}) == 5

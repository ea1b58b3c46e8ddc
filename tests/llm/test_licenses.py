from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm import jobs
from claimwright.llm.license_templates import (
    LICENSE_PARAGRAPHS,
    LicenseTemplate,
    default_templates,
)
from claimwright.llm.licenses import LicenseScanner, scan_licenses
from tests.llm import corpus
from tests.support import load

PHRASES = st.lists(st.sampled_from("abc"), max_size=14).map(" ".join)
LICENSE_NOTICES = {
    "Apache License": "Apache-2.0",
    "CC BY-NC": "CC-BY-NC-4.0",
    "General Public License": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "MIT License": "MIT",
}


def scan(*texts, templates=default_templates(), threshold=0.8):
    return LicenseScanner(templates, threshold).scan(pa.array(texts, pa.binary()))[0]


def dice(left, right):
    left, right = (Counter(zip(words, words[1:])) for words in (left, right))
    return 2 * (left & right).total() / max(left.total() + right.total(), 1)


@settings(deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=3), st.lists(PHRASES, max_size=3))
def test_pruning_preserves_best_match(texts, template_texts):
    templates = [
        LicenseTemplate("id", "kind", template_text) for template_text in template_texts
    ]
    for text, matches in zip(texts, scan(*texts, templates=templates, threshold=0.6)):
        passages = [
            text.split()[start:end]
            for start, end in combinations(range(len(text.split()) + 1), 2)
        ]
        best_score = max(
            (
                dice(p, template_text.split())
                for p in passages
                for template_text in template_texts
            ),
            default=0,
        )
        assert [match[2] for match in matches[:1]] == (
            [pytest.approx(best_score)] if best_score >= 0.6 else []
        )


def test_each_template_is_best_match_for_its_own_text():
    templates = default_templates()
    results = scan(
        *(f"Before.\n{template.text.upper()}\nAfter." for template in templates)
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(*t[:2], 1)] for t in templates
    ]


def test_matches_reworded_notices_and_ignores_incidental_mentions():
    reworded = (
        LICENSE_PARAGRAPHS["MIT"]
        .replace("Software", "“Work”", 2)
        .replace("\n", "\n # ")
    )
    two_notices = "Größe. Licenced under the MIT\xa0licence — all rights reserved."
    [fuzzy_match], notice_matches, mention_matches = scan(
        reworded, two_notices, "The MIT campus is under the bridge. All rights."
    )
    assert fuzzy_match[0] == "MIT" and 0.9 < fuzzy_match[2] < 1
    excerpts = [match[3] for match in notice_matches]
    assert excerpts == ["Licenced under the MIT\xa0licence", "all rights reserved"]
    assert mention_matches == []


def test_handles_edge_case_rows_and_empty_input(spark):
    licensed_row = (
        30,
        corpus.EDGE_CASE_ROWS[5][1] + " Released under the MIT License.",
    )
    docs = corpus.with_conflicting_columns(
        corpus.make_corpus(spark, [*corpus.EDGE_CASE_ROWS, licensed_row, licensed_row])
    )
    results = scan_licenses(docs).collect()
    assert Counter(row.license for row in results) == {
        None: len(corpus.EDGE_CASE_ROWS),
        "MIT": 2,
    }
    assert scan_licenses(docs.limit(0)).collect() == []


def test_job_detects_license_notices_in_sample_corpus(spark, medium_dir):
    licenses_df = jobs.document_licenses(spark, medium_dir)
    licenses_by_id = dict(licenses_df.select("doc_id", "all_licenses").collect())
    assert len(set(licenses_by_id.values())) > len(LICENSE_NOTICES)
    for doc in load(medium_dir, "documents").to_pylist():
        text = " ".join(doc["text"].lower().split())
        expected = [
            name for notice, name in LICENSE_NOTICES.items() if notice.lower() in text
        ]
        assert licenses_by_id[doc["doc_id"]] == ",".join(expected)

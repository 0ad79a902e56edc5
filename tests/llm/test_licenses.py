import random
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import jobs
from retailflow.llm.license_texts import LicenseTemplate, get_builtin_templates
from retailflow.llm.licenses import LicenseScanner, scan_licenses, words_of
from retailflow.llm.window_bands import SearchTarget, WindowBandIndex, bands_needed
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text

TEMPLATES = get_builtin_templates()
TEXTS = {(template.license, template.name): template.text for template in TEMPLATES}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES)


def make_shingles(words: list[bytes], width: int) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(width))))


def reference_matches(text: str) -> dict[LicenseTemplate, float]:
    """Return each template's maximum containment over all sliding windows, if at least 0.8."""
    matches = {}
    shingles_by_width = {
        width: make_shingles(words_of(text), width) for width in (3, 4, 5)
    }
    for template in TEMPLATES:
        words = words_of(template.text)
        width = min(5, len(words))
        template_shingles, window_size = (
            set(make_shingles(words, width)),
            (len(words) - width + 1) * 5 // 4,
        )
        if not template_shingles.isdisjoint(doc_shingles := shingles_by_width[width]):
            overlap = max(
                len(template_shingles & set(doc_shingles[i : i + window_size]))
                for i in range(len(doc_shingles))
            )
            if 5 * overlap >= 4 * len(template_shingles):
                matches[template] = overlap / len(template_shingles)
    return matches


def test_band_count_is_minimal_for_target_miss_probability():
    for similarity in 0.1, 0.3, 0.9:
        bands = bands_needed(similarity, 2, 1e-3)
        assert (1 - similarity**2) ** bands <= 1e-3 < (1 - similarity**2) ** (bands - 1)


@pytest.mark.parametrize(
    ("size", "needed", "reach"), [(1, 1, 1), (3, 3, 3), (15, 12, 18)]
)
def test_matches_at_threshold_meet_target_recall(size, needed, reach):
    rng, misses = np.random.default_rng(size), 0
    for _ in range(300):
        target_hashes, doc_hashes = (
            rng.integers(2**32, size=count, dtype="u4") | 1 for count in (size, 1100)
        )
        start = rng.integers(990, 1040)
        doc_hashes[start + rng.choice(reach, needed, replace=False)] = target_hashes[
            :needed
        ]
        misses += not WindowBandIndex(
            {0: SearchTarget(target_hashes, needed, reach)}, 2, 0.02
        ).candidates(doc_hashes)
    assert misses <= 12


def test_edited_templates_in_long_texts_match_brute_force(scanner):
    rng, containments = random.Random(3), set()
    for seed in range(60):
        words = rng.choice(TEMPLATES[:13] if seed % 2 else TEMPLATES).text.split()
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randrange(len(words)), "edited")
        text = f"{generate_text(seed, rng.randint(0, 1200))} {' '.join(words)} {generate_text(0, seed)}"
        expected = reference_matches(text)
        assert {
            match.template: match.containment for match in scanner.matches(text)
        } == expected
        containments.update(expected.values())
    assert len(containments) > 5


def test_scattered_phrases_do_not_match(scanner):
    words = TEXTS["MIT", "text"].split()
    phrases = (
        " ".join(words[start : start + 15]) for start in range(0, len(words), 10)
    )
    assert scanner.matches(f" {generate_text(1, 40)} ".join(phrases)) == []


def test_reports_spans_and_best_license_with_edge_case_rows(spark, scanner):
    license_comment = TEXTS["BSD-3-Clause", "text"].upper().replace("\n", "\n * ")
    text = f"İİ 🙂 {generate_text(1, 50)}\n/* {license_comment} */ All rights reserved."
    docs_df = make_docs_df(spark, [*EDGE_CASE_ROWS, (None, text), (None, text)])
    matches = scan_licenses(docs_df, scanner).collect()
    assert Counter(
        (row.doc_id, row.license, row.containment, row.best) for row in matches
    ) == {
        (None, "BSD-3-Clause", 1.0, True): 2,
        (None, "BSD-2-Clause", 1.0, False): 2,
        (None, "All-Rights-Reserved", 1.0, True): 2,
    }
    matched_texts = {text[row.start : row.end] for row in matches if row.best}
    assert matched_texts == {license_comment.rstrip("."), "All rights reserved"}


def test_sample_documents_match_brute_force(spark, small_dir, small_texts):
    expected = Counter(
        (doc_id, template.license, template.name, containment)
        for doc_id, text in small_texts.items()
        for template, containment in reference_matches(text).items()
    )
    matches_df = jobs.find_license_matches(spark, small_dir)
    assert expected and rows_of(matches_df.select(matches_df.columns[:4])) == expected


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="a word each"):
        LicenseScanner([LicenseTemplate("X", "text", "...")])

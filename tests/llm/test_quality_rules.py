"""Test the quality rules against a plain Python implementation."""

import math
import re
import string
import unicodedata
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from depotlens.llm import quality_rules
from depotlens.llm.quality_rules import (
    LanguageReference,
    QualityRules,
    ReferenceSettings,
    drop_low_quality,
    fit_references,
    evaluate_corpus,
    evaluate_quality,
)
from depotlens.operators.frames import literal_frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import COMMON_WORDS, EDGE_CASE_TEXTS, TextGenerator

DOCS_SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def distance(p: list[float], q: list[float]) -> float:
    mixture = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    entropy = [
        -sum(share * math.log2(share) for share in shares if share > 0)
        for shares in (p, q, mixture)
    ]
    return math.sqrt(entropy[2] - (entropy[0] + entropy[1]) / 2)


def character_class(char: str) -> int:
    category = unicodedata.category(char)
    class_matches = [
        char in " \t\n\v\f\r",
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        category in ("Lu", "Lt"),
        char in ".,;:'\"()、。，" or category in ("Pd", "Pi", "Pf"),
        category[0] == "N",
    ]
    return [*class_matches, True].index(True)


def expected_verdict(text: str | None, references: list[LanguageReference]) -> str:
    """Return the name of the first rule that rejects the text, or 'kept' if all rules pass."""

    def sampling_tolerance(n_bins: int, sample_size: float) -> float:
        return 2 * (n_bins - 1) / (8 * math.log(2) * sample_size)

    def add_other_bin(*shares: float) -> list[float]:
        return [*shares, 1 - sum(shares)]

    def matches_word_distribution(expected: dict[str, float]) -> bool:
        observed = [terms.count(word) / len(terms) for word in expected]
        coverage = add_other_bin(sum(expected.values()))
        threshold = min(0.35, 0.75 * distance(add_other_bin(0), coverage))
        word_distance = distance(
            add_other_bin(*observed), add_other_bin(*expected.values())
        )
        pooled_distance = distance(add_other_bin(sum(observed)), coverage)
        return (
            word_distance**2
            <= threshold**2 + sampling_tolerance(len(observed) + 1, len(terms))
            and pooled_distance <= threshold
        )

    if expected_counts(text)[-1]:
        return "base"
    class_counts = Counter(map(character_class, text))
    terms = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    min_distance = min(
        distance([class_counts[i] / len(text) for i in range(6)], ref.class_shares)
        for ref in references
    )
    if len(text) >= 200 and min_distance**2 > 0.15**2 + sampling_tolerance(
        6, len(text) / 6
    ):
        return "characters"
    return (
        "kept"
        if not terms
        or any(matches_word_distribution(ref.word_shares) for ref in references)
        else "words"
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit references for two languages on a corpus where a third of the English rows are copies of one junk text."""
    generator = TextGenerator(1)
    rows = [
        (0, generator.prose(300, language), language)
        for language in ("en", "de")
        for _ in range(20)
    ]
    rows += [(0, "BUY $$$ " * 30, "en")] * 10 + [
        (0, generator.prose(300), "rare"),
        (0, None, None),
    ]
    return fit_references(
        literal_frame(spark, rows, DOCS_SCHEMA), ReferenceSettings(common_words=8)
    )


def test_counts_match_plain_python(spark):
    generator = TextGenerator(2)
    texts = (
        EDGE_CASE_TEXTS
        + [" ".join(generator.choices("abc\n", k=n)) for n in range(40)]
        + [generator.prose(20_000)]
    )
    unique_words = [f"w{number}" for number in range(60)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)] + [
        " ".join(unique_words[:n] + unique_words[:15]) for n in (44, 45)
    ]
    docs = literal_frame(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCS_SCHEMA
    )
    results = evaluate_quality(docs, []).orderBy("doc_id").collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in results] == list(
        map(expected_counts, texts)
    )
    assert [row.kept for row in results[-4:]] == [False, True, False, True]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(f"w{number}" for number in range(250_000))
    assert (
        evaluate_quality(literal_frame(spark, [(0, text, None)], DOCS_SCHEMA), [])
        .first()
        .n_repeat_words
        == 0
    )


def test_junk_does_not_skew_common_words_or_class_shares(references):
    assert {ref.language: set(ref.word_shares) for ref in references} == {
        language: set(words) for language, words in COMMON_WORDS.items()
    }
    assert all(
        ref.class_shares[1] > 0.75 and ref.class_shares[-1] == 0 for ref in references
    )


def test_distances_match_jensen_shannon(spark):
    near_ref = LanguageReference(
        "en", [0.5, 0.5, 0, 0, 0, 0], {"the": 0.25, "of": 0.25}
    )
    far_ref = LanguageReference("de", [0, 0, 0, 0, 1, 0], {"der": 1.0})
    rules = QualityRules(min_words=1, min_characters=1)
    row = evaluate_quality(
        literal_frame(spark, [(0, "The, the 7 éa $", "de")], DOCS_SCHEMA),
        [far_ref, near_ref],
        rules,
    ).first()
    assert row.character_distance == pytest.approx(
        distance([n / 15 for n in (4, 7, 1, 1, 1, 1)], near_ref.class_shares)
    )
    assert row.word_distance == pytest.approx(
        distance([2 / 3, 0, 1 / 3], [0.25, 0.25, 0.5])
    )


def test_keeps_prose_with_any_language_label_and_drops_junk(spark, references):
    generator = TextGenerator(3)
    clean = [
        (1, generator.prose(n, "de"), label)
        for n in (50, 80, 3000)
        for label in ("de", "en", "rare", None)
    ]
    stopword_spam = " ".join(
        f"the {word} the of" for word in generator.words(150) if len(word) > 5
    )
    junk = [(0, text, "en") for text in [*map(generator.junk, range(4)), None, ""]]
    results = evaluate_quality(
        literal_frame(spark, clean + junk, DOCS_SCHEMA), references
    ).collect()
    assert [row.kept for row in results] == [bool(row.doc_id) for row in results]
    assert [row.word_distance is None for row in results] == [
        not row.text for row in results
    ]
    lenient_rules = QualityRules(max_repeat_pct=100, max_character_distance=1)
    assert (
        not evaluate_quality(
            literal_frame(spark, [(0, stopword_spam, "en")], DOCS_SCHEMA),
            references,
            lenient_rules,
        )
        .first()
        .kept
    )


def test_verdicts_match_plain_python_on_progressively_corrupted_texts(
    spark, references
):
    generator, texts = TextGenerator(8), list(EDGE_CASE_TEXTS)
    for n_words in (55, 120, 400):
        for noise_words in (
            ["the", "of"],
            ["ABC", "123"],
            ["$%"],
            [word for word in generator.words(99) if len(word) > 4],
        ):
            texts += [
                generator.edited(
                    generator.prose(n_words), n_words * tenths // 10, noise_words
                )
                for tenths in range(11)
            ]
    expected = [expected_verdict(text, references) for text in texts]
    result_df = evaluate_quality(
        literal_frame(
            spark,
            [(doc_id, text, "en") for doc_id, text in enumerate(texts)],
            DOCS_SCHEMA,
        ),
        references,
    )
    assert [row.kept for row in result_df.collect()] == [
        verdict == "kept" for verdict in expected
    ]
    assert set(expected) == {"base", "characters", "words", "kept"}


def test_drops_gibberish_of_any_length_unless_its_language_is_unknown_and_trusted(
    spark, references
):
    generator = TextGenerator(9)
    words = [
        "".join(generator.choices(string.ascii_lowercase, k=generator.randint(3, 7)))
        for _ in range(2_000)
    ]
    rows = [
        (n, " ".join(words[:n]), label)
        for n in (50, 60, 100, 120, 2_000)
        for label in ("en", "rare", None)
    ]
    docs = literal_frame(spark, rows, DOCS_SCHEMA)
    assert drop_low_quality(docs, references).collect() == []
    assert (
        drop_low_quality(
            docs, references, QualityRules(trust_unknown_languages=True)
        ).collect()
        == rows[1::3]
    )


def test_common_word_counts_ignore_case_and_punctuation(spark):
    docs = literal_frame(
        spark,
        [(0, "The | the. | (THE) | of, | Of\u00a0ЖЕ же 7 e\u0301", "en")],
        DOCS_SCHEMA,
    )
    (reference,) = fit_references(
        docs, ReferenceSettings(min_documents=1, min_characters=1)
    )
    assert reference.word_shares == {
        "the": 3 / 8,
        "of": 2 / 8,
        "же": 2 / 8,
        "e\u0301": 1 / 8,
    }


def test_common_words_have_no_length_limit(spark):
    generator = TextGenerator(7)
    rows = [
        (
            0,
            "nicht nicht nicht tarafından tarafından " * 10 + generator.prose(50, "de"),
            "de",
        )
        for _ in range(10)
    ]
    (reference,) = fit_references(
        literal_frame(spark, rows, DOCS_SCHEMA), ReferenceSettings(common_words=2)
    )
    assert reference.word_shares == {"nicht": 0.3, "tarafından": 0.2}


@pytest.mark.parametrize("covered", [0.1, 0.225, 0.286])
def test_drops_long_word_salad_despite_low_coverage_reference(
    spark, references, covered
):
    generator = TextGenerator(6)
    low_coverage_ref = LanguageReference(
        "thin", references[0].class_shares, {"qa": covered / 2, "qo": covered / 2}
    )
    # Synthetic text that contains none of the common English words.
    word_salad = " ".join(
        word for word in generator.words(1000) if word not in COMMON_WORDS["en"]
    )
    docs = literal_frame(
        spark, [(0, word_salad, "en"), (1, generator.prose(1000), "en")], DOCS_SCHEMA
    )
    result_df = evaluate_quality(
        docs, [*references, low_coverage_ref], QualityRules(max_character_distance=1)
    ).orderBy("doc_id")
    assert [(row.base_failed, row.kept) for row in result_df.collect()] == [
        (False, False),
        (False, True),
    ]


def test_word_distance_is_null_for_text_without_letters(spark, references):
    row = evaluate_quality(
        literal_frame(spark, [(0, " ".join(map(str, range(200))), "en")], DOCS_SCHEMA),
        references,
    ).first()
    assert row.word_distance is None and not row.kept


def test_filtering_preserves_duplicate_rows_null_ids_and_arbitrary_column_names(
    spark, references
):
    text = TextGenerator(4).prose(200)
    docs = literal_frame(
        spark, [(None, text, None)] * 2 + [(1, "short", "en")], DOCS_SCHEMA
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("kept", "usage", "_carried_text", "a.b")}
    )
    assert drop_low_quality(docs, references).collect() == docs.collect()[:2]
    assert evaluate_quality(docs, references).first()[3:6] == (
        "usage",
        "_carried_text",
        "a.b",
    )


def test_evaluate_corpus_matches_separate_fit_and_evaluate(spark):
    generator = TextGenerator(5)
    texts = [
        *(generator.prose(100) for _ in range(30)),
        *map(generator.junk, range(4)),
        *EDGE_CASE_TEXTS,
    ]
    docs = literal_frame(
        spark,
        [
            (doc_id, text, "en" if doc_id % 9 else None)
            for doc_id, text in enumerate(texts)
        ],
        DOCS_SCHEMA,
    )
    assert_same_rows(
        collect_sorted_rows(evaluate_corpus(docs)),
        collect_sorted_rows(evaluate_quality(docs, fit_references(docs)).drop("text")),
    )
    assert evaluate_corpus(docs.limit(0)).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_references(
            literal_frame(spark, [(0, "a", "x"), (0, "a", None)], DOCS_SCHEMA),
            ReferenceSettings(min_documents=1),
        )

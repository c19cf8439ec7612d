"""Rule-based quality filtering using repetition counts and distances to per-language reference distributions.

Each text yields two histograms, one of character classes and one of common words. Both are compared with each
language's reference using the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
Common words are counted over a text's *terms* (lowercased letter sequences), ignoring case and punctuation.
Everything is computed with built-in functions, and evaluation requires no shuffle.
"""

import math
import unicodedata
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_insert,
    array_min,
    array_prepend,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from depotlens.llm.columns import (
    PASSTHROUGH_PREFIX,
    restore_columns,
    evaluate_once,
    stash_columns,
    text_or_empty,
)
from depotlens.operators.frames import materialize, with_computed

OTHER_SPACES = "\t\n\v\f\r"
# Character histogram bins: ASCII whitespace, lowercase letters, each of FURTHER_CLASSES, and everything else.
SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
FURTHER_CLASSES = (r"\p{Lu}\p{Lt}", r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，", r"\p{N}")
# An explicit character list is matched by table lookup, which is much faster than a Unicode category check.
LATIN_SMALL_LETTERS = "".join(
    char for char in map(chr, range(256)) if unicodedata.category(char) == "Ll"
)
N_CLASSES = len(FURTHER_CLASSES) + 3
MOST_LANGUAGES = 1_000
# Adjacent characters tend to share a class, so this many characters count as one independent sample.
CHARACTERS_PER_DRAW = 6
_WORD_DISTANCES_TYPE = "array<struct<apart: double, pooled: double>>"


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words in typical text of a language."""

    language: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    The base rules require ``min_words`` words, of which at most ``max_repeat_pct`` percent belong to a repeated
    trigram. The histogram checks apply only from ``min_characters`` characters or ``min_words`` words, respectively.
    Short texts deviate from their reference through sampling noise, so each squared distance threshold is raised by
    ``noise_allowance`` times the expected divergence for a sample of the text's size.

    The fewer terms a reference's common words cover, the closer it is to a text that contains none of them. Each
    reference's word threshold is therefore capped at ``word_salad_fraction`` of the distance to such a text. Pooling
    all common words in one bin leaves little sampling noise, so the pooled distance must meet the threshold with no
    allowance. As a result, a text with no common words is rejected regardless of its length.

    Text in a language that no reference covers is also rejected. With ``trust_unknown_languages``, the common-word
    check is skipped for texts whose ``lang`` names such a language.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    min_characters: int = 200
    max_character_distance: float = 0.15
    max_word_distance: float = 0.35
    noise_allowance: float = 2.0
    word_salad_fraction: float = 0.75
    trust_unknown_languages: bool = False


@dataclass(frozen=True)
class ReferenceSettings:
    """Settings for fitting language references.

    Each ``lang`` value, including null, gets a reference if it has at least ``min_documents`` texts of at least
    ``min_characters`` characters. All qualifying texts are used. Class frequencies are medians across texts, and the
    ``common_words`` are the most frequent of the words found in many distinct texts, so heavily duplicated junk skews
    neither. Words of any length are eligible.
    """

    common_words: int = 24
    min_documents: int = 10
    min_characters: int = 200


def fit_references(
    docs: DataFrame, settings: ReferenceSettings = ReferenceSettings()
) -> list[LanguageReference]:
    """Fit references on a corpus with ``text`` and ``lang``. Raise ``ValueError`` above ``MOST_LANGUAGES`` languages."""
    texts = docs.select(col("lang").cast("string"), text_or_empty("text").alias("text"))
    counts_df = with_computed(
        texts, {"classes": _class_counts(col("text")), "n_characters": length("text")}
    )
    return _build_references(
        counts_df, _compute_word_frequencies(docs, settings), settings
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, distances and the ``kept`` flag to rows with ``text`` and ``lang``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    Each distance is to the nearest reference, so a wrong, rare or null ``lang`` has no effect. A distance is null,
    and its check passes, if the text is too short or there is no reference; the word distance is also null if the text
    has no terms. Thresholds are inclusive. Null or empty text has counts of 0 and is rejected.
    Every row, including duplicates, is evaluated on its own full text. Results overwrite columns of the same name.
    """
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )
    return _apply_rules(
        _compute_text_metrics(docs, vocabulary), vocabulary, references, rules
    )


def evaluate_corpus(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    settings: ReferenceSettings = ReferenceSettings(),
) -> DataFrame:
    """Like ``evaluate_quality``, but fit references on ``docs``, counting characters only once, and drop ``text``."""
    word_freqs = _compute_word_frequencies(docs, settings)
    vocabulary = sorted({word for freqs in word_freqs.values() for word in freqs})
    metrics_df = materialize(
        _compute_text_metrics(docs, vocabulary).drop(f"{PASSTHROUGH_PREFIX}text")
    )
    return _apply_rules(
        metrics_df,
        vocabulary,
        _build_references(metrics_df, word_freqs, settings),
        rules,
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    evaluated_df = evaluate_quality(
        stash_columns(docs, text=col("text"), lang=col("lang")), references, rules
    )
    return restore_columns(evaluated_df.filter("kept"))


def _apply_rules(
    metrics_df: DataFrame,
    vocabulary: list[str],
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> DataFrame:
    n_characters, n_words, n_terms, n_repeated = map(
        col, ["n_characters", "n_words", "n_terms", "n_repeated"]
    )
    known_language = col("lang").isNull() | _null_safe_isin(
        col("lang"), [ref.language for ref in references]
    )
    check_words = (known_language | lit(not rules.trust_unknown_languages)) & (
        n_words >= rules.min_words
    )
    class_distances = [
        _jensen_shannon_distance(col("classes"), n_characters, ref.class_shares)
        for ref in references
    ]
    word_freqs = [ref.word_shares for ref in references if ref.word_shares]
    word_distances = array(
        *[_word_distances(vocabulary, freqs) for freqs in word_freqs]
    )
    distances = {
        "character_distance": when(
            n_characters >= max(rules.min_characters, 1), _min_distance(class_distances)
        ),
        "word_distances": when(
            check_words & (n_terms > 0), word_distances.cast(_WORD_DISTANCES_TYPE)
        ),
    }
    distances_df = with_computed(metrics_df, distances)

    def exceeds_limit(
        distance: Column, limit: float, degrees_of_freedom: int, sample_size: Column
    ) -> Column:
        expected_divergence = try_divide(
            lit(degrees_of_freedom / (8 * math.log(2))), sample_size
        )
        return coalesce(
            distance**2 > limit**2 + rules.noise_allowance * expected_divergence,
            lit(False),
        )

    n_common = max((len(ref.word_shares) for ref in references), default=0)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_pct * n_words
    )
    n_samples = n_characters / CHARACTERS_PER_DRAW
    is_char_outlier = exceeds_limit(
        col("character_distance"),
        rules.max_character_distance,
        N_CLASSES - 1,
        n_samples,
    )
    word_checks = [
        (col("word_distances")[i], _word_distance_threshold(freqs, rules))
        for i, freqs in enumerate(word_freqs)
    ]
    mismatches = [
        exceeds_limit(dist["apart"], limit, n_common, n_terms)
        | (dist["pooled"] > limit)
        for dist, limit in word_checks
    ]
    is_word_outlier = coalesce(
        reduce(and_, mismatches, lit(bool(mismatches))), lit(False)
    )
    results = {
        "n_words": n_words,
        "word_chars": n_characters - col("classes")[0],
        "n_symbols": col("n_symbols").cast("long"),
        "n_dup_lines": col("n_dup_lines").cast("long"),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "character_distance": col("character_distance"),
        "word_distance": array_min("word_distances.apart"),
    }
    return restore_columns(distances_df.withColumns(results), *results)


def _word_distance_threshold(
    word_freqs: Mapping[str, float], rules: QualityRules
) -> float:
    """Return a reference's word distance threshold, capped below the distance of a text with no common words."""
    p_common = sum(word_freqs.values())
    p_other = max(1 - p_common, 0.0)
    kl_sum = (
        p_common
        + math.log2(2 / (1 + p_other))
        + (p_other * math.log2(2 * p_other / (1 + p_other)) if p_other else 0.0)
    )
    return min(
        rules.max_word_distance,
        rules.word_salad_fraction * math.sqrt(max(kl_sum / 2, 0.0)),
    )


def _compute_text_metrics(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Compute per-text counts and histograms of character classes (``classes``) and vocabulary words (``uses``)."""
    text = col("text")
    words = col("words")
    terms = col("terms")
    # Keep steps without lambdas separate from higher-order functions so that Spark can use codegen for them.
    term_steps = (
        {"terms": _extract_terms(text)},
        {
            "common": F.filter(terms, lambda term: term.isin(vocabulary)),
            "n_terms": size(terms).cast("long"),
        },
    )
    steps = (
        {"words": _words(text)},
        {"runs": _hash_trigrams(words)},
        {
            "runs": sort_array("runs"),
            "common": sort_array(concat("common", lit(vocabulary))),
        },
        {
            "n_repeated": _count_repeated_words(words, col("runs")).cast("long"),
            "uses": _count_extra_occurrences(col("common")),
            "classes": _class_counts(text),
            "n_characters": length(text).cast("long"),
            "n_words": size(words).cast("long"),
        },
    )
    inputs = stash_columns(
        docs, text=text_or_empty("text"), lang=col("lang").cast("string")
    )
    inputs = reduce(with_computed, term_steps, inputs).drop("terms")
    report_columns = {
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": _count_duplicate_lines(text),
    }
    return (
        reduce(with_computed, steps, inputs)
        .withColumns(report_columns)
        .drop("text", "words", "runs", "common")
    )


def _build_references(
    counts_df: DataFrame, word_freqs: dict, settings: ReferenceSettings
) -> list[LanguageReference]:
    """Combine each language's median character class frequencies with its common-word frequencies."""
    n_characters = col("n_characters")
    # Rounding limits each median's buffer to about a thousand distinct values, regardless of the number of texts.
    medians = [
        median(F.round(col("classes")[i] / n_characters, 3)) for i in range(N_CLASSES)
    ]
    eligible_df = counts_df.filter(
        (n_characters >= max(settings.min_characters, 1))
        & _null_safe_isin(col("lang"), word_freqs)
    )
    profiles = eligible_df.groupBy("lang").agg(F.count("*"), array(*medians)).collect()
    return [
        LanguageReference(
            language,
            [freq / sum(class_freqs) for freq in class_freqs],
            word_freqs[language],
        )
        for language, n_texts, class_freqs in profiles
        if n_texts >= settings.min_documents and sum(class_freqs)
    ]


def _compute_word_frequencies(
    docs: DataFrame, settings: ReferenceSettings
) -> dict[str | None, dict[str, float]]:
    """Return each language's common words and their frequencies relative to its total term count."""
    language = col("lang").cast("string")
    languages = (
        docs.groupBy(language)
        .count()
        .filter(col("count") >= settings.min_documents)
        .take(MOST_LANGUAGES + 1)
    )
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"lang names more than {MOST_LANGUAGES} languages")
    word_freqs = {name: {} for name, _ in languages}
    texts = docs.filter(
        (length("text") >= settings.min_characters)
        & _null_safe_isin(language, word_freqs)
    )
    texts = texts.select(language, text_or_empty("text").alias("text"))
    # Each text hashes to one of 64 bits, so a word's bit count indicates whether it occurs in many distinct texts.
    tokenized_df = with_computed(
        texts,
        {
            "words": _extract_terms(col("text")),
            "bit": expr("shiftleft(1L, hash(text))"),
        },
    )
    # An empty-string sentinel carries each text's total term count, so it ranks first in every language.
    exploded_df = tokenized_df.select(
        "lang", "bit", posexplode(array_append("words", "")).alias("n_before", "word")
    )
    occurrences = F.sum(when(col("word") == "", col("n_before")).otherwise(1))
    # Each task pre-aggregates its words before the shuffle and sends only its top candidates to the final ranking.
    counts_df = exploded_df.groupBy("lang", "word").agg(
        bit_count(bit_or("bit")).alias("spread"), occurrences.alias("uses")
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("spread"), desc("uses"), "word")
    )
    top_words = (
        counts_df.withColumn("rank", rank)
        .filter(col("rank") <= settings.common_words + 1)
        .collect()
    )
    totals = {row.lang: row.uses for row in top_words if not row.word}
    for row in top_words:
        if row.word:
            word_freqs[row.lang][row.word] = row.uses / totals[row.lang]
    return word_freqs


def _null_safe_isin(value: Column, options: Collection[str | None]) -> Column:
    return when(value.isNull(), None in options).otherwise(
        value.isin([opt for opt in options if opt is not None])
    )


def _normalize_whitespace(text: Column) -> Column:
    for space in OTHER_SPACES:
        text = replace(text, lit(space), lit(" "))
    return text


def _words(text: Column) -> Column:
    """Split text into words. Splitting on a single literal character is several times faster than using a regex."""
    return array_remove(split(_normalize_whitespace(text), " "), "")


def _extract_terms(text: Column) -> Column:
    """Extract lowercased letter sequences. Replacing the few non-letters is faster than matching every term."""
    letters = regexp_replace(
        lower(text), rf"[^[ {LATIN_SMALL_LETTERS}]\p{{L}}\p{{M}}]", " "
    )
    return array_remove(split(letters, " "), "")


def _class_counts(text: Column) -> Column:
    """Count characters per class by removing each class in turn. The first pass is cheap and removes most of them."""

    def count_remaining(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(length(remaining))
        stripped = regexp_replace(remaining, f"[{classes[0]}]+", "")
        return evaluate_once(
            stripped,
            lambda rest: array_prepend(
                count_remaining(rest, classes[1:]), length(remaining) - length(rest)
            ),
        )

    def build_histogram(normalized: Column) -> Column:
        n_spaces = octet_length(normalized) - octet_length(
            replace(normalized, lit(" "))
        )
        remaining = regexp_replace(
            regexp_replace(normalized, f"[ {LATIN_SMALL_LETTERS}]+", ""),
            f"[{SMALL_LETTERS}]+",
            "",
        )
        other_counts = evaluate_once(
            remaining,
            lambda rest: array_prepend(
                count_remaining(rest, FURTHER_CLASSES), n_spaces
            ),
        )
        return evaluate_once(
            other_counts,
            lambda counts: array_insert(
                counts, 2, length(normalized) - _array_sum(counts).cast("int")
            ),
        )

    return evaluate_once(_normalize_whitespace(text), build_histogram)


def _count_extra_occurrences(sorted_words: Column) -> Column:
    """Return the occurrence count minus one for each distinct word in a sorted array.

    Applied to a text's common words merged with the full vocabulary, this gives the text's vocabulary histogram.
    """
    end_indices = F.filter(
        sequence(lit(0), size(sorted_words)),
        lambda i: ~get(sorted_words, i).eqNullSafe(get(sorted_words, i + 1)),
    )
    return evaluate_once(
        end_indices,
        lambda ends: transform(ends, lambda _, i: _position_gap(ends, i, -1) - 1),
    )


def _position_gap(positions: Column, index: Column, default_previous: int) -> Column:
    return positions[index] - coalesce(get(positions, index - 1), lit(default_previous))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return evaluate_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _hash_trigrams(words: Column) -> Column:
    """Encode each word trigram as a long, with its hash in the upper 32 bits and its position in the lower 32."""

    def pack_trigram(i: Column) -> Column:
        return (
            xxhash64(words[i], words[i + 1], words[i + 2])
            .bitwiseAND(-(2**32))
            .bitwiseOR(i)
        )

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3)).otherwise(
        array()
    )
    return transform(starts, pack_trigram)


def _count_repeated_words(words: Column, sorted_hashes: Column) -> Column:
    """Count words in repeated trigrams. Candidates are found by hash, then compared by text to rule out collisions."""

    def format_trigram(i: Column) -> Column:
        return concat_ws(" ", words[i], words[i + 1], words[i + 2], i)

    def find_repeat_starts(trigrams: Column) -> Column:
        repeated = _filter_adjacent_duplicates(
            trigrams, lambda trigram: substring_index(trigram, " ", 3)
        )
        return sort_array(
            transform(
                repeated, lambda trigram: substring_index(trigram, " ", -1).cast("int")
            )
        )

    def count_newly_covered(starts: Column) -> Column:
        return transform(
            starts, lambda _, i: least(_position_gap(starts, i, -3), lit(3))
        )

    candidates = _filter_adjacent_duplicates(
        sorted_hashes, lambda packed: shiftright(packed, 32)
    )
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    return _array_sum(
        evaluate_once(
            evaluate_once(
                sort_array(transform(positions, format_trigram)), find_repeat_starts
            ),
            count_newly_covered,
        )
    )


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the items whose key equals that of an adjacent item."""

    def has_adjacent_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_items, i - 1))) | (
            key(item) == key(get(sorted_items, i + 1))
        )

    return F.filter(sorted_items, has_adjacent_duplicate)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _min_distance(distances: list[Column]) -> Column:
    return array_min(array(*distances).cast("array<double>"))


def _word_distances(vocabulary: list[str], word_freqs: Mapping[str, float]) -> Column:
    """Compute distances with one bin per common word (``apart``) and one bin for all common words (``pooled``).

    Both histograms have an additional bin for all other terms.
    """
    vocab_indices = lit(list(map(vocabulary.index, word_freqs)))
    n_terms = col("n_terms")
    coverage = min(sum(word_freqs.values()), 1.0)

    def compute_distances(counts: Column, n_other: Column) -> Column:
        per_word = _jensen_shannon_distance(
            concat(counts, array(n_other.cast("int"))),
            n_terms,
            [*word_freqs.values(), 1 - coverage],
        )
        pooled = _jensen_shannon_distance(
            array(n_terms - n_other, n_other), n_terms, [coverage, 1 - coverage]
        )
        return struct(per_word.alias("apart"), pooled.alias("pooled"))

    common_counts = transform(vocab_indices, lambda i: col("uses")[i])
    return evaluate_once(
        common_counts,
        lambda counts: evaluate_once(
            n_terms - _array_sum(counts),
            lambda n_other: compute_distances(counts, n_other),
        ),
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, reference: Sequence[float]
) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a histogram and a reference distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = transform(counts, lambda count: count / total)
    expected = lit([float(freq) for freq in reference])
    kl_terms = zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(_array_sum(kl_terms) / 2, lit(0.0)))

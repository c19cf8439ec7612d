"""Test the quality and toxicity classifiers for numerical correctness and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from depotlens.llm.examples import build_labelled_examples
from depotlens.llm.kneser_ney import N_TOKENS, ClassModels, extract_bigrams
from depotlens.llm.quality_classifier import (
    Features,
    SubwordSettings,
    fit_quality_model,
    score_quality,
)
from depotlens.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from depotlens.operators.frames import literal_frame
from tests.llm import plain_models
from tests.llm.made_up import INSULTS, EDGE_CASE_TEXTS, TextGenerator, documents


def make_labels_df(spark, labels: list[int | None]):
    return literal_frame(spark, enumerate(labels), "doc_id long, label int")


def collect_scores(scored_df) -> list[float]:
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_labelled_examples_respect_limit_and_exclude_invalid_labels(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (None, 1),
        (99, 1),
        (4, 7),
    ]
    docs_df = documents(spark, ["a", "b", "c", None, "e"])
    labels_df = literal_frame(spark, rows, "doc_id long, label int")
    assert sorted(
        build_labelled_examples(docs_df, labels_df, "label", 10).collect()
    ) == [(0, "a", 1), (3, "", 0)]
    duplicated_df = docs_df.union(
        literal_frame(spark, [(0, "a"), (0, None), (3, None)] * 100, docs_df.schema)
    )
    assert sorted(
        build_labelled_examples(duplicated_df, labels_df, "label", 10).collect()
    ) == [(0, "a", 1), (3, "", 0)]
    assert build_labelled_examples(duplicated_df, labels_df, "label", 1).count() == 1


class TestQuality:
    SETTINGS = SubwordSettings(
        bucket_bits=14, shard_examples=100, epochs=2, min_steps=1000
    )

    @staticmethod
    def corpus(generator: TextGenerator, n_docs: int) -> list[str]:
        return [
            (
                generator.prose(90, generator.choice(["en", "de"]))
                if i % 2
                else generator.junk(i // 2)
            )
            for i in range(n_docs)
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        docs_df = documents(spark, cls.corpus(TextGenerator(1), 200) + EDGE_CASE_TEXTS)
        return fit_quality_model(
            docs_df,
            make_labels_df(spark, [0, 1] * 100 + [0] * len(EDGE_CASE_TEXTS)),
            "label",
            cls.SETTINGS,
        )

    def test_classifies_held_out_documents(self, spark, model):
        scores = collect_scores(
            score_quality(documents(spark, self.corpus(TextGenerator(2), 60)), model)
        )
        assert [score >= 0.7 for score in scores] == [False, True] * 30

    def test_score_is_softmax_of_projected_mean_embedding(self, spark, model):
        bags = [
            plain_models.feature_shares(text, self.SETTINGS) for text in EDGE_CASE_TEXTS
        ]
        exp_logits = np.exp(
            [
                list(bag.values())
                @ model.embeddings[list(bag)].astype(float)
                @ model.output
                for bag in bags
            ]
        )
        scores = collect_scores(
            score_quality(
                documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("old")), model
            )
        )
        assert (
            scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4)
            and scores[:3] == [0.5] * 3
        )

    def test_sgd_with_shard_averaging_matches_reference(self, spark):
        settings = SubwordSettings(
            bucket_bits=10, dimensions=3, shard_examples=4, epochs=2, min_steps=9
        )
        docs_df = documents(
            spark,
            [*(text[:150] for text in self.corpus(TextGenerator(3), 10)), "", "é é 📦"],
        )
        shards_df = docs_df.groupBy(pmod(xxhash64("text"), lit(3))).agg(
            expr("collect_list((text, doc_id % 2))")
        )
        embeddings, output_weights = plain_models.train_reference_subword_model(
            [examples for _, examples in shards_df.collect()], settings
        )
        model = fit_quality_model(
            docs_df, make_labels_df(spark, [0, 1] * 6), "label", settings
        )
        assert (
            model.embeddings == pytest.approx(embeddings, abs=1e-5)
            and abs(embeddings).max() > 0.01
        )
        assert model.output == pytest.approx(output_weights, abs=1e-5)

    def test_features_include_word_char_ngrams_and_bigram(self):
        (first, _), (second, _) = Features(
            pa.array(["aéc", "aéx"]), SubwordSettings()
        ).bags()
        assert len(first) == 1 + 4 + 3 + 2 + 1 and len(set(first) & set(second)) == len(
            ["<a", "aé", "<aé"]
        )

    def test_model_is_invariant_to_partitioning_and_duplicate_rows(self, spark, model):
        docs_df = documents(spark, self.corpus(TextGenerator(1), 200) + EDGE_CASE_TEXTS)
        labels_df = make_labels_df(spark, [0, 1] * 100 + [0] * len(EDGE_CASE_TEXTS))
        refitted_model = fit_quality_model(
            docs_df.union(docs_df).repartition(5), labels_df, "label", self.SETTINGS
        )
        assert np.array_equal(refitted_model.embeddings, model.embeddings)

    def test_score_is_one_half_without_training_examples(self, spark):
        docs_df = documents(spark, ["some text"])
        assert collect_scores(
            score_quality(
                docs_df, fit_quality_model(docs_df, make_labels_df(spark, []), "label")
            )
        ) == [0.5]


class TestToxicity:
    @staticmethod
    def corpus(generator: TextGenerator, n_docs: int, insults: list[str]) -> list[str]:
        texts = [
            generator.prose(
                generator.choice([60, 200, 900]), generator.choice(["en", "de"])
            )
            for _ in range(n_docs)
        ]
        return [
            text if i % 5 else generator.edited(text, len(text) // 300 + 1, insults)
            for i, text in enumerate(texts)
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        """Fit a model on many insult variants. A third of the examples are near-duplicates of one toxic text."""
        generator = TextGenerator(1)
        texts = cls.corpus(
            generator,
            200,
            [insult + suffix for insult in INSULTS for suffix in generator.words(30)],
        )
        texts += [generator.edited(texts[0], 1) for _ in range(100)] + EDGE_CASE_TEXTS
        labels = [1, 0, 0, 0, 0] * 40 + [1] * 100 + [0] * len(EDGE_CASE_TEXTS)
        return fit_toxicity_model(
            documents(spark, texts), make_labels_df(spark, labels), "label"
        )

    def test_classifies_held_out_documents_with_unseen_insult_variants(
        self, spark, model
    ):
        texts = self.corpus(
            TextGenerator(2), 100, [insult.upper() + "ish" for insult in INSULTS]
        )
        scores = collect_scores(score_toxicity(documents(spark, texts), model))
        assert [score >= 0.5 for score in scores] == [
            True,
            False,
            False,
            False,
            False,
        ] * 20

    def test_scores_and_filters_edge_case_texts_preserving_input_columns(
        self, spark, model
    ):
        docs_df = documents(spark, [*EDGE_CASE_TEXTS * 2, INSULTS[0]]).withColumn(
            "score", lit("own")
        )
        scores = collect_scores(score_toxicity(docs_df, model))
        assert (
            scores[:3] == [0, 0, 0]
            and scores[-1] > 0.5
            and all(0 <= score <= 1 for score in scores)
        )
        assert drop_toxic(docs_df, model).collect() == [
            row for row in docs_df.collect() if scores[row.doc_id] < 0.5
        ]

    def test_pruned_model_scores_match_reference_despite_duplicate_rows(self, spark):
        examples = [
            f"{text} end{i}"
            for i, text in enumerate(self.corpus(TextGenerator(5), 60, INSULTS))
        ]
        labels = [1, 0, 0, 0, 0] * 12
        settings = ToxicitySettings(token_evidence=6, pair_evidence=6)
        texts = [
            *examples,
            *self.corpus(TextGenerator(6), 10, INSULTS),
            *EDGE_CASE_TEXTS[3:6],
            *EDGE_CASE_TEXTS[7:],
        ]
        reference_model = plain_models.KneserNeyPair(examples, labels, settings)
        margins = np.array(list(map(reference_model.margin, texts)))
        assert 0 < len(reference_model.kept_pairs) < len(reference_model.uses) / 10

        docs_df = documents(spark, examples)
        duplicated_df = docs_df.union(
            literal_frame(spark, [(0, examples[0])] * 200, docs_df.schema)
        )
        model = fit_toxicity_model(
            duplicated_df, make_labels_df(spark, labels), "label", settings
        )
        expected = 1 / (1 + np.exp(-model.slope * margins - model.intercept))
        assert collect_scores(
            score_toxicity(documents(spark, texts), model)
        ) == pytest.approx(expected, abs=1e-4)
        # The sigmoid is the maximum-likelihood fit to Platt's targets, so residuals at the training margins cancel out.
        train_margins = margins[:60].round(3)
        residuals = 1 / (
            1 + np.exp(-model.slope * train_margins - model.intercept)
        ) - np.where(labels, 13 / 14, 1 / 50)
        assert [residuals.sum(), residuals @ train_margins] == pytest.approx(
            [0, 0], abs=1e-3
        )

    def test_unpruned_probabilities_match_hand_computed_values(self, spark):
        no_pruning = ToxicitySettings(
            discount=0.5, min_ratio=0, token_evidence=-1, pair_evidence=-1
        )
        model = fit_toxicity_model(
            documents(spark, ["a b a b", "a c c"]),
            make_labels_df(spark, [0, 1]),
            "label",
            no_pruning,
        )
        class_models = ClassModels(**model.tables.value)
        # Continuation counts of a, b and c are 1.5, 1, 0 (non-toxic) and 0.5, 0, 2 (toxic).
        # Their discounts are 1, 0.5 and 0.5, normalized by 3.
        non_toxic_b = 0.5 / 2.5 + 0.4 * 0.5 / 3
        toxic_b = 0.4 * 0.5 / 3
        prob_b_given_a = class_models.probabilities(
            extract_bigrams(pa.array(["a b"]))[0]
        )[:, 1]
        assert prob_b_given_a == pytest.approx(
            [1.5 / 2 + 0.5 / 2 * non_toxic_b, 0.5 * toxic_b], rel=1e-5
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_scores_are_invariant_to_bigram_broadcast_limit(self, spark):
        train_df = documents(spark, self.corpus(TextGenerator(3), 10, INSULTS))
        labels_df = make_labels_df(spark, [1, 0, 0, 0, 0] * 2)
        docs_df = documents(
            spark, self.corpus(TextGenerator(4), 5, INSULTS) * 2 + EDGE_CASE_TEXTS
        ).withColumn("gain", lit("own"))

        def fit_model(max_pairs: int):
            return fit_toxicity_model(
                train_df,
                labels_df,
                "label",
                ToxicitySettings(pair_evidence=1, max_pairs=max_pairs),
            )

        expected = collect_scores(score_toxicity(docs_df, fit_model(500_000)))
        for model in map(fit_model, (0, 20)):
            assert collect_scores(score_toxicity(docs_df, model)) == pytest.approx(
                expected, abs=1e-5
            )
        non_toxic_rows = drop_toxic(docs_df, model, 0.01).orderBy("doc_id").collect()
        assert non_toxic_rows == [
            row for row in docs_df.collect() if expected[row.doc_id] < 0.01
        ]

    def test_conditional_distributions_sum_to_one(self, model):
        class_models = ClassModels(**model.tables.value)
        for context in (
            extract_bigrams(pa.array([f"the {INSULTS[0]} unheard"]))[0] // N_TOKENS
        ):
            probabilities = class_models.probabilities(
                context * N_TOKENS + np.arange(N_TOKENS)
            )
            assert probabilities.min() > 0 and probabilities.sum(
                axis=1, dtype=float
            ) == pytest.approx([1, 1], abs=1e-5)

    @pytest.mark.parametrize("given", [[], [0, 0], [1, 1]])
    def test_scores_are_zero_when_training_data_lacks_a_class(self, spark, given):
        docs_df = documents(spark, ["some text", INSULTS[0]])
        assert collect_scores(
            score_toxicity(
                docs_df,
                fit_toxicity_model(docs_df, make_labels_df(spark, given), "label"),
            )
        ) == [0, 0]

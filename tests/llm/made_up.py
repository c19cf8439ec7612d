"""Synthetic test documents. All text, including the junk and the insults, is fictional."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depotlens.operators.frames import literal_frame

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed ha at".split(),
    "de": "en ch ei sch ung ü ge ver ie ß".split(),
}
INSULTS = ["grubwit", "snorkface", "blaggart"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "Éa éa ÉA İ ß",
    "no break here\x85now\x1cyes",
    "nul\0inside 📦📦 é 日本語のテキスト",
    "a\n\na\n \n \na\r\na\n",
    "#*$%&|<> <|endoftext|> it's 12,345.6",
    "again " * 300,
    "x" * 50_000,
]


class TextGenerator(random.Random):
    """Generate synthetic text in which about a third of the words are stop words of the given language."""

    def words(self, n_words: int, language: str = "en") -> list[str]:
        def generate_word() -> str:
            if self.random() < 0.35:
                return self.choices(
                    COMMON_WORDS[language], [1 / rank for rank in range(1, 9)]
                )[0]
            return "".join(self.choices(SYLLABLES[language], k=self.randint(2, 4)))

        return [generate_word() for _ in range(n_words)]

    def prose(self, n_words: int, language: str = "en") -> str:
        words = self.words(n_words, language)
        return " ".join(
            " ".join(words[i : i + 12]).capitalize() + "."
            for i in range(0, n_words, 12)
        )

    def edited(
        self, text: str, n_edits: int, replacements: list[str] | None = None
    ) -> str:
        words = text.split(" ")
        for i in self.sample(range(len(words)), n_edits):
            words[i] = (
                self.choice(replacements)
                if replacements
                else f"edit{self.randrange(10**9)}"
            )
        return " ".join(words)

    def junk(self, kind: int) -> str:
        words = self.words(90)
        return [
            " ".join(word + self.choice(["###", "$$$", "%%%"]) for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(
                word for word in self.words(200) if word not in COMMON_WORDS["en"]
            ),
            " ".join(word for word in words[:10] for _ in range(9)),
        ][kind % 4]


def documents(spark, texts: list[str | None]):
    """Build a DataFrame of the texts with sequential document IDs starting at 0."""
    return literal_frame(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(
    output_dir: Path,
    documents: list[tuple],
    labels: list[tuple],
    benchmark: list[tuple],
) -> str:
    """Write the three pipeline input tables and an empty pages table as Parquet, padding short rows with nulls."""
    long_type = pa.int64()
    string_type = pa.string()
    label_type = pa.int32()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": label_type, "toxic": label_type},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
        "pages": ([], {"page_id": long_type, "url": string_type}),
    }
    for name, (rows, fields) in tables.items():
        records = [dict(zip(fields, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import accumulate

import pyarrow as pa

from tests.support import collect_dicts, create_df
from wardcast.llm.queries import TABLES

DOCUMENTS_SCHEMA = TABLES["documents"]
SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "sch ei un ge ch be ü zu pf ß",
    "ru": "ст но то на ен ов ни ра",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12 34 ?!",
    "É İ \U0001f600 \x00 x",
    "y" * 5000,
]


def generate_text(n_words: int, seed: int = 0, lang: str = "en") -> str:
    """Generate text by sampling words from a synthetic vocabulary with Zipf-like frequencies."""
    vocab_rng = random.Random(lang)
    vocabulary = [
        "".join(
            vocab_rng.choices(SYLLABLES[lang].split(), k=1 + rank.bit_length() // 3)
        )
        for rank in range(3000)
    ]
    cum_weights = list(accumulate(1 / (rank + 2) for rank in range(len(vocabulary))))
    return " ".join(
        random.Random(seed).choices(vocabulary, cum_weights=cum_weights, k=n_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en", **more
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": None,
        "n_chars": None if text is None else len(text),
    } | more


def create_documents_df(spark, texts: list, **extra_columns: str):
    """Create a DataFrame from row dicts or texts (using the index as doc_id). Extra columns are set to 'mine'."""
    rows = [
        text if isinstance(text, dict) else make_document(doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(
        spark,
        [row | dict.fromkeys(extra_columns, "mine") for row in rows],
        DOCUMENTS_SCHEMA | extra_columns,
    )


def make_conflicting_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys((*names, "row", "salt", "my.note"), "string")


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_dicts(df)}


def strings(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

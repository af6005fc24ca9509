"""Synthetic text, edge-case data and brute-force reference implementations of the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "original score noise draw group path identity place label bucket band tile rank host page template "
    "prediction summary dimensions row_block remainder _salt _salts a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ter", "sun", "ab", "re", "ox"),
) -> str:
    """Generate synthetic text from random words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words with unique placeholders."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each set to the literal ``mine``."""
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]],
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that column names are unique and conflicting columns are unchanged, except ``overwritten_columns``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert {
        value for row in result_df.select(*preserved_columns).collect() for value in row
    } == {"mine"}


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. Non-blank text with fewer than ``size`` words forms a single shingle."""
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def groups_by_brute_force(
    texts: Mapping[int, str | None], min_percent: int
) -> dict[int, int]:
    """Map each document to the lowest ID in its connected component, using all-pairs Jaccard similarity."""
    shingles, component_ids = {
        doc_id: shingle_set(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left] & shingles[right])
        if (
            100 * overlap
            >= min_percent * (len(shingles[left]) + len(shingles[right]) - overlap)
            and component_ids[left] != component_ids[right]
        ):
            min_label, max_label = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return component_ids


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Hierarchical language identification: predict the language family, then the language within it."""

import sys
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.llm.svm import Duels, Example
from callfloor.llm.tasks import map_texts
from callfloor.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_WORD_COUNTS = (1, 2, 4, 8)
_EXAMPLES_TYPE = pa.list_(pa.struct({"indexes": pa.binary(), "values": pa.binary()}))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Linear SVMs over character n-grams that classify the language family and the language within it."""

    families: Duels
    languages: Mapping[str, Duels]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        max_documents: int = 4000,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        cost: float = 2.0,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang`` from at most ``max_documents`` rows, with an equal quota per language.

        Rows with a null ``lang`` or no letters are ignored, and texts are deduplicated within each language.
        """
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        examples_col = map_texts(
            "text", _training_examples, "array<struct<indexes: binary, values: binary>>"
        )
        rows = (
            _sample_per_language(training_df, max_documents)
            .select("lang", "draw", examples_col.alias("examples"))
            .collect()
        )
        grouped_examples: defaultdict[str, defaultdict[str, list[Example]]] = (
            defaultdict(lambda: defaultdict(list))
        )
        for language, _, serialized_examples in sorted(rows, key=lambda row: row[:2]):
            for indexes, values in serialized_examples:
                example = np.frombuffer(indexes, np.int32), np.frombuffer(
                    values, np.float32
                )
                grouped_examples[family_by_language.get(language, language)][
                    language
                ].append(example)
        family_examples = {
            family: sum(members.values(), [])
            for family, members in grouped_examples.items()
        }
        language_models = {
            family: Duels.fit(members, _NUM_FEATURES, cost)
            for family, members in grouped_examples.items()
        }
        return cls(Duels.fit(family_examples, _NUM_FEATURES, cost), language_models)

    def predict(self, text: str) -> tuple[str, str | None, float]:
        """Return the predicted language, its family, and the product of their confidence scores."""
        features = _extract_features(text)
        if features is None or not self.languages:
            return UNDETERMINED, None, 0.0
        family, family_confidence = self.families.choose(features)
        language, language_confidence = self.languages[family].choose(features)
        return language, family, family_confidence * language_confidence


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Null texts and texts without letters get ``und``, a null family and a score of 0, as do all texts if the
    model had no training examples. Duplicate rows get the same prediction, and exact ties resolve to the
    first class name. Other columns pass through, including nulls, unless they share a name with an output
    column. Empty input returns an empty DataFrame.
    """

    def predict_batch(texts: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [model.predict(text.decode(errors="replace")) for text in texts],
            _PREDICTION_TYPE,
        )

    predictions = nest_input_columns(
        docs,
        prediction=map_texts(
            "text", predict_batch, "lang_pred string, family string, score double"
        ),
    )
    return restore_input_columns(
        predictions.select("original", "prediction.*"), "lang_pred", "family", "score"
    )


def _sample_per_language(training_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample each language's lowest-hash distinct texts. Only hashes are ranked, first per salt to avoid skew."""
    hashed_df = training_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    ).dropna()
    num_languages = hashed_df.select("lang").distinct().count()
    if num_languages > max_documents:
        raise InputError(
            f"{max_documents} documents cannot cover {num_languages} languages"
        )
    lowest_hashes = hashed_df.select("lang", "draw").distinct()
    for partition_cols in (["lang", F.pmod("draw", F.lit(64))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        lowest_hashes = lowest_hashes.withColumn("rank", rank).filter(
            F.col("rank") <= max_documents // max(num_languages, 1)
        )
    sampled_keys = F.broadcast(materialize(lowest_hashes.drop("rank")))
    return hashed_df.join(sampled_keys, ["lang", "draw"], "left_semi").dropDuplicates(
        ["lang", "draw"]
    )


def _training_examples(texts: Sequence[bytes]) -> pa.Array:
    """Extract features from each full text and a few short passages, so the model also handles short inputs."""
    examples = []
    for text in texts:
        words = text.decode(errors="replace").split()
        passages = [
            words[zlib.crc32(text, size) % max(len(words) - size + 1, 1) :][:size]
            for size in _PASSAGE_WORD_COUNTS
        ]
        feature_vectors = (
            _extract_features(" ".join(passage)) for passage in [words, *passages]
        )
        examples.append(
            [
                _to_sparse(features)
                for features in feature_vectors
                if features is not None
            ]
        )
    return pa.array(examples, _EXAMPLES_TYPE)


def _to_sparse(features: np.ndarray) -> tuple[bytes, bytes]:
    indexes = np.flatnonzero(features).astype(np.int32)
    return indexes.tobytes(), features[indexes].tobytes()


def _extract_features(text: str) -> np.ndarray | None:
    """Return a unit vector of square-rooted hashed character n-gram frequencies, or None if there are no letters."""
    if not any(map(str.isalpha, text)):
        return None
    normalized = f" {unicodedata.normalize('NFC', text).lower()} "
    code_points = _build_letter_table().take(
        np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != ord(" ")
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    buckets = np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=_NUM_FEATURES).astype(np.float32) / len(buckets)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and combining marks and maps the rest to a space."""
    is_letter = np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )
    return np.where(is_letter, np.arange(len(is_letter)), ord(" ")).astype(np.uint32)

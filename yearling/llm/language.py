"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks n-grams by descending frequency. Each text is assigned the language whose profile
has the smallest out-of-place distance to its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from yearling.llm.arrays import GOLDEN_GAMMA, find, concat_ranges, unique_counts
from yearling.llm.frames import annotate_texts, map_chunks, valid_text
from yearling.llm.text import blank_unless, code_points

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
MAX_PROFILE_ENTRIES = 2_000_000

_RANKING_SALT_BUCKETS = 256
_SPACE = ord(" ")
# A sortable uint64 key packs a text's index within its chunk, a count and an n-gram hash.
_GRAM_BITS = np.uint64(32)
_COUNT_BITS = np.uint64(22)
_GROUP_SHIFT = _GRAM_BITS + _COUNT_BITS
_COUNTING_CHUNK_BYTES = 2**19
_SCORING_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram hashes in ascending order, with their frequency ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]
    size: int

    def distances(
        self, texts: pa.Array, text_profile_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return out-of-place distances of shape (texts, languages) and each text's upper bound."""
        text_indices, grams, ranks = _text_profiles(texts, text_profile_size)
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        distances = np.empty((len(texts), len(self.languages)))
        for column, (profile_grams, profile_ranks) in enumerate(
            zip(self.grams, self.ranks)
        ):
            expected_ranks = np.append(profile_ranks, -self.size)[
                find(profile_grams, unique_grams)
            ]
            rank_diffs = np.minimum(np.abs(expected_ranks[inverse] - ranks), self.size)
            distances[:, column] = np.bincount(text_indices, rank_diffs, len(texts))
        return distances, self.size * np.bincount(text_indices, minlength=len(texts))


def fit_language_profiles(docs: DataFrame, size: int = 2_000) -> LanguageProfiles:
    """Build a profile for each `lang` from the `size` most frequent n-grams across its texts.

    Rows with a null `lang` are ignored. Frequency ties are broken by n-gram hash.
    """

    def count_chunk_ngrams(chunk: pa.RecordBatch):
        languages = chunk["lang"].dictionary_encode()
        keys, counts = _count_ngrams(chunk["text"], languages.indices.to_numpy())
        return (
            languages.dictionary.take(keys >> _GROUP_SHIFT),
            keys.astype(np.uint32),
            counts,
        )

    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_text()
    )
    partial_counts = map_chunks(
        labelled,
        count_chunk_ngrams,
        "lang string, gram bigint, n bigint",
        _COUNTING_CHUNK_BYTES,
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    def select_top_ngrams(df: DataFrame, *salts: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("lang", *salts).orderBy(desc("n"), "gram")
        )
        return df.withColumn("place", rank).filter(col("place") <= size)

    # Rank within salt buckets first to bound the partition size for languages with many n-grams.
    ranked = select_top_ngrams(
        select_top_ngrams(counts, col("gram") % _RANKING_SALT_BUCKETS)
    )
    entries = ranked.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("gram")
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"profiles of {size} n-grams are too large for so many languages"
        )
    aggregations = [("gram", "list"), ("place", "list")]
    profiles = (
        entries.group_by("lang", use_threads=False)
        .aggregate(aggregations)
        .sort_by("lang")
    )
    return LanguageProfiles(
        profiles["lang"].to_pylist(),
        [grams.values.to_numpy().astype(np.uint32) for grams in profiles["gram_list"]],
        [ranks.values.to_numpy() - 1 for ranks in profiles["place_list"]],
        size,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 400
) -> DataFrame:
    """Add `language` and `language_score`, based on each text's top `text_profile_size` n-grams.

    The score is 1 if their ranks match the language's profile exactly, and 0 if none appears in it.
    Ties go to the language that sorts first. Null texts and texts without letters get `und` with
    score 0, as do all texts if `profiles` has no languages.
    """
    languages = pa.array([*profiles.languages, UNDETERMINED])

    def identify(texts: pa.Array):
        distances, max_distances = profiles.distances(texts, text_profile_size)
        distances = np.column_stack([distances, max_distances])
        nearest = np.where(
            max_distances > 0, distances.argmin(axis=1), len(profiles.languages)
        )
        return languages.take(nearest), (
            max_distances - distances.min(axis=1)
        ) / np.maximum(max_distances, 1)

    return annotate_texts(
        docs, identify, "language string, language_score double", _SCORING_CHUNK_BYTES
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group, n-gram) pairs as sorted, packed uint64 keys, and their counts.

    N-grams are extracted from lowercased runs of letters, padded with a space on each side.
    """
    chars, offsets = code_points(pc.utf8_lower(texts))
    chars = np.insert(blank_unless(chars, np.strings.isalpha), offsets, _SPACE)
    group_bits = np.repeat(
        group_ids.astype(np.uint64) << _GROUP_SHIFT, np.diff(offsets) + 1
    )
    is_letter = chars != _SPACE
    hashes = chars * GOLDEN_GAMMA
    keys = [(hashes[:-1] >> _GRAM_BITS | group_bits)[is_letter[:-1]]]
    within_word = is_letter[:-1] | is_letter[1:]
    for size in range(2, MAX_NGRAM_SIZE + 1):
        hashes = (hashes[:-1] + chars[size - 1 :]) * GOLDEN_GAMMA
        keys.append((hashes >> _GRAM_BITS | group_bits[: len(hashes)])[within_word])
        within_word = within_word[:-1] & is_letter[size - 1 : -1]
    return unique_counts(np.concatenate(keys))


def _text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and rank of each text's `size` most frequent n-grams."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    # Dense-rank the counts in descending order to preserve their ordering in fewer bits.
    dense_ranks = np.cumsum(np.bincount(counts, minlength=1) > 0, dtype=np.uint64)
    keys |= (dense_ranks[-1] - dense_ranks)[counts] << _GRAM_BITS
    keys.sort()
    starts = np.searchsorted(
        keys, np.arange(len(texts), dtype=np.uint64) << _GROUP_SHIFT
    )
    lengths = np.minimum(np.diff(starts, append=len(keys)), size)
    top_keys = keys[concat_ranges(starts, lengths)]
    return (
        (top_keys >> _GROUP_SHIFT).view(np.int64),
        top_keys.astype(np.uint32),
        concat_ranges(0, lengths),
    )

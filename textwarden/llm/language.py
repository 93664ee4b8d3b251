"""Language identification by kernel ridge regression over a string kernel.

The kernel counts the character n-grams of length 1 to 4 that two texts share (a blended spectrum kernel), normalised so
that self-similarity is 1. A few training texts serve as Nystroem landmarks: each text is represented by its kernel
values against them, and a one-vs-rest ridge regression is fitted for each language.

The outputs for a batch are ``presence @ landmarks @ coefficients``. The product of the last two is precomputed after
fitting, so scoring takes one narrow matrix multiplication per batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, row_number, struct, xxhash64

from textwarden.cluster import apply_arrow_udf, map_batches, materialise
from textwarden.llm.batches import (
    SLICE_BYTES,
    decode_code_points,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_slices,
    with_text_udf_columns,
)
from textwarden.llm.frames import broadcast_if_small, whole_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4

# N-grams are hashed to this many bits, which bounds the model size regardless of landmark length and variety.
HASH_BITS = 20

# Maximum number of cells in a presence matrix, and the number of columns multiplied at a time.
_MAX_PRESENCE_CELLS = 1 << 22
_MATMUL_BLOCK_COLUMNS = 1 << 14

# Oversample by this many standard deviations so that a sample almost never falls short of its target size.
_MARGIN_STDDEVS = 5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_LETTERS_ONLY = np.array(
    [code if code > 127 or chr(code).islower() else 32 for code in range(256)], np.uint8
)


def extract_hashed_ngrams(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text in a slice, lowercased and with ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    codes = decode_code_points(_ASCII_LETTERS_ONLY[get_bytes_and_offsets(padded)[0]])
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << HASH_BITS
    char_row_keys = row_keys[:-1].repeat(pc.utf8_length(padded).to_numpy())
    # Process very long texts in overlapping chunks, keeping only the distinct n-grams of each chunk.
    chunks = (
        slice(start, start + SLICE_BYTES + MAX_NGRAM_LENGTH)
        for start in range(0, len(codes), SLICE_BYTES)
    )
    keys = reduce(
        np.union1d,
        (_distinct_ngram_keys(codes[chunk], char_row_keys[chunk]) for chunk in chunks),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, row_keys), (keys & ((1 << HASH_BITS) - 1)).view(np.int32)
    )


def _distinct_ngram_keys(codes: np.ndarray, char_row_keys: np.ndarray) -> np.ndarray:
    """Return sorted, distinct keys with the row index in the high bits and an n-gram hash in the low bits."""
    hashes, keys = np.zeros(len(codes), np.uint32), []
    for shift in range(MAX_NGRAM_LENGTH):
        end_codes = codes[shift:]
        end_row_keys = char_row_keys[shift:]
        hashes = (hashes[: len(end_codes)] + end_codes) * _HASH_MULTIPLIER
        keys.append(
            (end_row_keys | hashes >> (32 - HASH_BITS))[
                char_row_keys[: len(end_codes)] == end_row_keys
            ]
        )
    keys = np.sort(np.concatenate(keys))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _multiply_presence_matrix(
    ngrams: pa.ListArray,
    columns: np.ndarray,
    width: int,
    get_rows: Callable[[slice], np.ndarray],
) -> np.ndarray:
    """Multiply the L2-normalised n-gram presence matrix by the matrix whose rows ``get_rows`` returns.

    ``columns`` maps each hash bucket to one of ``width`` columns, or to ``width`` if it occurs in no landmark.
    """
    batch_size = max(_MAX_PRESENCE_CELLS // width, 1)
    products = []
    for start in range(0, len(ngrams), batch_size):
        batch = ngrams[start : start + batch_size]
        sizes = batch.value_lengths().to_numpy()
        presence = np.zeros((len(batch), width + 1), np.float32)
        presence.put(
            np.arange(0, presence.size, width + 1).repeat(sizes)
            + columns.take(batch.flatten().to_numpy()),
            1,
        )
        blocks = (
            slice(low, min(low + _MATMUL_BLOCK_COLUMNS, width))
            for low in range(0, width, _MATMUL_BLOCK_COLUMNS)
        )
        products.append(
            sum(presence[:, block] @ get_rows(block) for block in blocks)
            / np.sqrt(sizes)[:, None]
        )
    return np.vstack(products)


class _LandmarkMatrix:
    """Bit-packed presence matrix with one row per distinct landmark n-gram and one column per landmark."""

    def __init__(self, ngrams: pa.ListArray):
        buckets = np.unique(ngrams.flatten().to_numpy())
        self.columns = np.full(1 << HASH_BITS, len(buckets), np.int32)
        self.columns[buckets] = np.arange(len(buckets))
        self._norms = np.sqrt(ngrams.value_lengths().to_numpy())
        self._bits = np.zeros((len(buckets), -(-len(ngrams) // 8)), np.uint8)
        for landmark, landmark_ngrams in enumerate(ngrams):
            self._bits[
                self.columns[landmark_ngrams.values.to_numpy()], landmark // 8
            ] |= (0x80 >> landmark % 8)

    def _matrix(self, rows: slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._norms)).astype(
            np.float32
        )

    def kernel(self, ngrams: pa.ListArray) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        return (
            _multiply_presence_matrix(
                ngrams, self.columns, len(self._bits), self._matrix
            )
            / self._norms
        )

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients into equivalent per-n-gram weights."""
        scaled = coefficients / self._norms[:, None]
        blocks = (
            slice(low, low + _MATMUL_BLOCK_COLUMNS)
            for low in range(0, len(self._bits), _MATMUL_BLOCK_COLUMNS)
        )
        return np.vstack(
            [(self._matrix(block) @ scaled).astype(np.float32) for block in blocks]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one weight per landmark n-gram and language."""

    languages: tuple[str, ...]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the predicted language and score for each text in a slice."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        outputs = _multiply_presence_matrix(
            extract_hashed_ngrams(texts),
            self.columns,
            len(self.weights),
            self.weights.__getitem__,
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        scores = outputs.max(axis=1).clip(0, 1).round(4).tolist()
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (self.languages[language_idx], score) if has_letter else (UNDETERMINED, 0.0)
            for language_idx, score, has_letter in zip(
                outputs.argmax(axis=1), scores, letter_mask
            )
        ]


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Training uses the full text of at most ``rows_per_language`` rows per language, sampled by a hash of ``doc_id``.
    Landmarks are selected round-robin across languages, so ``landmarks`` should allow several per language. Returns an
    empty model if there are no usable rows.
    """
    sample = materialise(_sample_training_rows(labelled, rows_per_language))
    landmark_rows = sample.orderBy("turn", "lang").limit(landmarks).toArrow()
    if not landmark_rows.num_rows:
        return LanguageModel((), np.empty(0), np.empty(0))
    languages = sorted(set(landmark_rows["lang"].to_pylist()))
    if sample.select("lang").distinct().count() > len(languages):
        raise ValueError(f"{landmarks} landmarks are too few for these languages")
    landmark_ngrams = landmark_rows["grams"].combine_chunks()
    basis = _LandmarkMatrix(landmark_ngrams)
    gram_matrix, moments = np.hsplit(
        _build_normal_equations(sample, basis, languages), [landmark_rows.num_rows]
    )
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel(landmark_ngrams), moments, rcond=1e-12
    )[0]
    return LanguageModel(tuple(languages), basis.columns, basis.weights(coefficients))


def _sample_training_rows(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Return a stratified sample with ``lang``, ``grams`` and ``turn``, the row's random rank within its language.

    Draws are uniform, so a language's row count gives a cutoff for its lowest draws. Only rows below it are ranked.
    """

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_hashed_ngrams(texts[rows]) for rows in iter_text_slices(texts)]
        )

    rows = labelled.select(
        "lang",
        (xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"),
        whole_text().alias("text"),
    )
    language_counts = broadcast_if_small(materialise(rows.groupBy("lang").count()))
    below_cutoff = col("draw") * col("count") <= rows_per_language + _MARGIN_STDDEVS * (
        math.sqrt(rows_per_language) + 1
    )
    texts = rows.join(language_counts, "lang").filter(
        below_cutoff & col("text").rlike(r"\p{L}")
    )
    ngrams = texts.select(
        "lang",
        "draw",
        apply_arrow_udf(extract_ngrams, "array<int>", "text").alias("grams"),
    )
    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy("draw", xxhash64("grams"))
    )
    return (
        ngrams.withColumn("turn", sample_rank)
        .filter(col("turn") <= rows_per_language)
        .drop("draw")
    )


def _build_normal_equations(
    sample: DataFrame, basis: _LandmarkMatrix, languages: list[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    broadcast_basis = sample.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = broadcast_basis.value.kernel(batch["grams"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums = kernel.T @ np.hstack([kernel, targets])
            values = pa.ListArray.from_arrays(
                lengths_to_offsets(np.full(len(sums), sums.shape[1])), sums.ravel()
            )
            yield pa.record_batch({"landmark": np.arange(len(sums)), "values": values})

    partials = map_batches(
        sample.select("lang", "grams"),
        compute_partial_sums,
        "landmark bigint, values array<double>",
    )
    cells = (
        partials.select("landmark", posexplode("values"))
        .groupBy("landmark", "pos")
        .agg(F.sum("col").alias("total"))
    )
    cells = cells.toArrow().sort_by([("landmark", "ascending"), ("pos", "ascending")])
    return cells["total"].to_numpy().reshape(pc.max(cells["landmark"]).as_py() + 1, -1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based on each row's full ``text``, overwriting any columns with those names.

    ``score`` is the highest regression output, clipped to [0, 1]; it is low for very short, mixed-language or
    out-of-distribution text. Ties go to the language that sorts first. A text that is null or has no letters gets
    ``und`` and 0, as does every text if the model is empty. All rows are preserved, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> list[tuple[str, float]]:
        return broadcast_model.value.predict(texts)

    return with_text_udf_columns(
        docs, predict_language, "lang_pred string, score double"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 1 / 3
) -> DataFrame:
    """Keep the rows of ``docs``, unchanged, whose language is identified with a score of at least ``min_score``."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")

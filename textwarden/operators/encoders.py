"""Batch inference with pretrained sentence encoders.

These models have a maximum sequence length. To avoid truncation, longer texts are split into passages whose embeddings
are combined in a length-weighted average. The result is L2-normalised, or all zeros for an empty text.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from textwarden.operators.embeddings import Lookup, Pooling, TextEncoder, WordVectors
from textwarden.operators.features import FeatureBlock
from textwarden.operators.sparse import SparseRows

SentenceModel = Callable[[Sequence[str]], np.ndarray]

BATCH_SIZE = 64

# The weight matrices of an attention layer. They are serialised with every task, so their total size is capped.
ATTENTION_MATRICES = ("position", "query", "key", "value", "output")
MAX_ATTENTION_WEIGHTS = 8_000_000

# The model most recently loaded by this worker process, keyed by encoder ID.
_model_cache: dict[uuid.UUID, SentenceModel] = {}


@dataclass(frozen=True)
class PretrainedEncoder(TextEncoder):
    """Produces L2-normalised embeddings from any model that maps a list of texts to a matrix with ``width`` columns.

    ``load`` runs once in each Python worker and returns that model.
    """

    name: str
    load: Callable[[], SentenceModel]
    width: int
    batch_size: int = BATCH_SIZE
    passage_words: int = 128
    _identity: uuid.UUID = field(default_factory=uuid.uuid4, init=False, repr=False)

    def block(
        self, df: DataFrame, text_col: Column | str
    ) -> tuple[DataFrame, FeatureBlock]:
        return df, FeatureBlock(text_col, self._encode, dense=True)

    def _encode(self, texts: pa.Array) -> SparseRows:
        return _encode_by_passage(
            self._model(), texts, self.width, self.passage_words, self.batch_size
        )

    def _model(self) -> SentenceModel:
        if self._identity not in _model_cache:
            _model_cache.clear()
            _model_cache[self._identity] = self.load()
        return _model_cache[self._identity]


class AttentionEncoder(WordVectors):
    """A sentence encoder built from word vectors and the weights of one self-attention layer (``units_df``).

    Each token's input is its word vector plus a positional embedding. The layer's output is added to this through a
    residual connection, and each passage is mean-pooled over its tokens. Out-of-vocabulary words are skipped. Word
    vectors are broadcast or joined as in ``WordVectors``.
    """

    name = "attention over word vectors"

    def __init__(
        self, vectors_df: DataFrame, units_df: DataFrame, width: int, **options: int
    ):
        super().__init__(vectors_df, width, unit_length=True, **options)
        if (
            units_df.agg(F.sum(size("weights"))).first()[0] or 0
        ) > MAX_ATTENTION_WEIGHTS:
            raise ValueError(
                f"the encoder has more than {MAX_ATTENTION_WEIGHTS:,} weights"
            )
        units_pdf = (
            units_df.select("matrix", "unit", "weights")
            .toArrow()
            .sort_by("unit")
            .to_pandas()
        )
        self._matrices = {
            name: np.stack(group["weights"])
            for name, group in units_pdf.groupby("matrix")
        }
        if missing := set(ATTENTION_MATRICES).difference(self._matrices):
            raise ValueError(f"the encoder lacks the matrices {sorted(missing)}")

    def pooling(self) -> Pooling:
        return partial(_pool_by_attention, self._matrices)


def _pool_by_attention(
    matrices: Mapping[str, np.ndarray], lookup: Lookup, texts: pa.Array
) -> SparseRows:
    position, query, key, value, output = (
        matrices[name] for name in ATTENTION_MATRICES
    )

    def attend(passage: str) -> np.ndarray:
        word_vectors = lookup.of_words(passage)
        if not len(word_vectors):
            return np.zeros(position.shape[1])
        inputs = word_vectors + position[: len(word_vectors)]
        scores = (inputs @ query.T) @ (key @ inputs.T) / np.sqrt(len(key))
        weights = np.exp(scores - scores.max(axis=1, keepdims=True))
        # Everything after the softmax is linear, so mean pooling can be applied first.
        context = (weights / weights.sum(axis=1, keepdims=True)).mean(axis=0) @ inputs
        return inputs.mean(axis=0) + output @ (value @ context)

    return _encode_by_passage(
        lambda batch: list(map(attend, batch)),
        texts,
        position.shape[1],
        len(position),
        BATCH_SIZE,
    )


def _encode_by_passage(
    model: SentenceModel, texts: pa.Array, width: int, max_words: int, batch_size: int
) -> SparseRows:
    passages = []
    for row_idx, text in enumerate(texts.fill_null("").to_pylist()):
        words = text.split()
        for start in range(0, len(words), max_words):
            passage = words[start : start + max_words]
            passages.append((len(passage), row_idx, " ".join(passage)))
    # Models pad each batch to its longest text, so sort by length to minimise padding.
    passages.sort(key=lambda passage: passage[0])
    weighted_sums = np.zeros((len(texts), width))
    for start in range(0, len(passages), batch_size):
        lengths, row_indices, batch = zip(*passages[start : start + batch_size])
        vectors = np.asarray(model(list(batch)), float)
        if vectors.shape != (len(batch), width):
            raise ValueError(
                f"the encoder gave shape {vectors.shape}, not {(len(batch), width)}"
            )
        for row_idx, length, vector in zip(row_indices, lengths, vectors):
            weighted_sums[row_idx] += length * vector
    return SparseRows.from_dense(weighted_sums).unit_length()


def sentence_transformer(
    model: str, width: int, batch_size: int = BATCH_SIZE
) -> PretrainedEncoder:
    """Create an encoder backed by ``sentence-transformers``, which must be installed on the executors.

    ``model`` is a name or a path that every executor can resolve.
    """

    def load_model() -> SentenceModel:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install textwarden[encoder] on the executors to use a sentence transformer"
            ) from error
        return partial(
            SentenceTransformer(model).encode,
            batch_size=batch_size,
            show_progress_bar=False,
        )

    return PretrainedEncoder(model, load_model, width, batch_size)

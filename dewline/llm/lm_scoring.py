"""Document scoring by masked pseudo-likelihood, using a network trained on the same corpus.

Each token is masked in turn and predicted from its left and right context (see `window_network`).
The document score is the sum of these conditional log-probabilities: fluent, typical text scores
high per token, while low-quality text scores low. See Salazar et al., "Masked Language Model
Scoring" (ACL 2020).

A token is a run of letters, digits and non-ASCII bytes, or a run of punctuation. ASCII letters are
lowercased. Exact counts are kept for all tokens in the corpus. The network predicts frequent tokens
directly and rare tokens by hashed class. A rare token's probability within its class is
proportional to its count, which is joined from a table that stays distributed and grows with the
corpus. Only tokens unseen in training fall back to the corpus's byte frequencies.

Null, empty and blank texts have no tokens. Document ids only affect how training data is sharded,
so they may be null or duplicated. Other columns are ignored. With empty input, scoring returns an
empty DataFrame and training returns an untrained model.
"""

import math
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    flatten_text_bytes,
    map_texts,
    run_start_mask,
    broadcast_per_worker,
    to_partial_sum_batch,
    estimate_text_bytes,
    split_text_batches,
)
from dewline.llm.columns import doc_id, utf8_text, text_or_empty
from dewline.llm.hot_keys import salted_join
from dewline.llm.scratch import materialize_compact
from dewline.llm.window_network import HuffmanTree, WindowNetwork
from dewline.sources.folders import materialize

MASK_RATE = 0.15
MINIBATCH_SIZE = 1024
RARE_CLASSES = 4096
# Longer tokens are treated as rare to keep them out of the broadcast.
MAX_TOKEN_BYTES = 32
_SCORING_BATCH_SIZE = 1024
# Log values are summed as fixed-point integers so that scores do not depend on row order.
_UNITS_PER_NAT = 1 << 24

_TOKEN_END_BYTE = ord(" ")
_BLANK, _SIGN, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte <= _TOKEN_END_BYTE
        else _SIGN if chr(byte) in string.punctuation else _LETTER
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Predictor:
    """Model state that is broadcast to the workers.

    The tree's leaves are the frequent `tokens`, followed by the rare-token classes. `class_uses`
    holds the count of each class, including a pseudo-count of `unseen_uses` for unseen tokens.
    """

    tokens: tuple[bytes, ...]
    class_uses: np.ndarray
    unseen_uses: float
    tree: HuffmanTree
    byte_log_probabilities: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A predictor and its `rare` token counts (`token`, `uses`), kept until the application ends."""

    predictor: Predictor
    rare: DataFrame


def train(
    docs: DataFrame,
    vocabulary_size: int = 30_000,
    steps: int = 3,
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Count all tokens in the corpus and train the network for one epoch.

    Documents are partitioned into shards of about `shard_bytes`. In each of `steps` steps, every
    task trains a replica of the network on one shard, masking `MASK_RATE` of the tokens, and the
    replicas' weights are averaged. With `steps=0`, the model predicts from token counts alone.

    The top `vocabulary_size` tokens are predicted directly, and the rest by class and count.
    """
    spark = docs.sparkSession
    initial_model = _init_model_from_counts(docs, vocabulary_size)
    predictor = initial_model.predictor
    shards = max(1, math.ceil(estimate_text_bytes(docs) / max(1, steps) / shard_bytes))
    for step in range(steps):
        trainer = _make_shard_trainer(
            broadcast_per_worker(
                spark, lambda snapshot=predictor: _TextScorer(snapshot)
            )
        )
        weight_deltas = build_training_shards(docs, shards, step, steps).mapInArrow(
            trainer, PARTIAL_SUM_SCHEMA
        )
        total = merge_partial_sums(
            weight_deltas, len(predictor.weights) + 1, np.float16
        ).astype(np.float32)
        predictor = replace(
            predictor, weights=predictor.weights + total[:-1] / max(1, total[-1])
        )
    return replace(initial_model, predictor=predictor)


def build_training_shards(
    docs: DataFrame, shards: int, step: int, steps: int
) -> DataFrame:
    """Return one step's texts, one shard per partition, sorted so task retries are deterministic.

    The shard hash includes the document id, so duplicate texts are spread across shards.
    """
    return (
        docs.select(utf8_text(), F.xxhash64(doc_id(), text_or_empty()).alias("lot"))
        .withColumn("shard", F.pmod("lot", F.lit(shards * steps)).cast("int"))
        .filter(F.floor(F.col("shard") / shards) == step)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("lot")
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row.

    Log-likelihood is summed over all tokens, in nats, and perplexity is
    `exp(-log_likelihood / n_tokens)`. A text with no tokens has log-likelihood 0 and null perplexity.
    """
    predictor = model.predictor
    get_scorer = broadcast_per_worker(docs.sparkSession, lambda: _TextScorer(predictor))
    schema = "n_tokens long, predicted double, rare array<struct<token: binary, if_unseen: float>>"
    predictions = map_texts(
        docs, [doc_id()], lambda texts: get_scorer().score(texts), schema
    )
    base_scores = materialize(
        predictions.withColumn("row", F.monotonically_increasing_id())
    )

    key_counts = model.rare.withColumnRenamed("uses", "copies")
    log_count = F.coalesce(F.log("uses"), F.col("if_unseen").cast("double"))
    rare_adjustments = (
        salted_join(
            base_scores.select("row", F.inline("rare")),
            model.rare,
            "token",
            key_counts,
            "left",
        )
        .groupBy("row")
        .agg(F.sum(F.rint(log_count * _UNITS_PER_NAT).cast("long")).alias("units"))
    )
    log_likelihood = F.col("predicted") + F.zeroifnull("units") / _UNITS_PER_NAT
    scored = base_scores.join(rare_adjustments, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def tokenize(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat token array and each text's start offset into it, plus a final end offset."""
    data, offsets = flatten_text_bytes(texts)
    lowercased = data.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _BLANK)
    token_starts = boundaries[token_runs]
    token_offsets = np.append(0, np.cumsum(boundaries[token_runs + 1] - token_starts))
    token_bytes = lowercased.translate(None, bytes(range(_TOKEN_END_BYTE + 1)))
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(token_starts), buffers)
    return tokens, np.searchsorted(token_starts, offsets)


class _TextScorer:
    def __init__(self, predictor: Predictor):
        self.model = predictor
        self.vocabulary = pa.array(predictor.tokens, pa.large_binary())
        self.network = WindowNetwork(predictor.tree, predictor.weights)

    def ids(self, tokens: pa.Array) -> np.ndarray:
        """Map tokens to vocabulary indices. Rare tokens get hashed class ids after the vocabulary."""
        ids = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy().copy()
        rare_tokens = tokens.filter(is_rare := ids < 0).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(zlib.crc32, rare_tokens), np.uint32, len(rare_tokens))
        ids[is_rare] = len(self.vocabulary) + hashes % RARE_CLASSES
        return ids

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token count, base score and rare tokens of each text.

        The base score assumes a count of 1 for every rare token. Each rare token also carries a
        fallback log count, estimated from its bytes, for use if it was not seen in training.
        """
        tokens, offsets = tokenize(texts)
        ids = self.ids(tokens)
        log_probs = np.zeros(len(tokens))
        for start in range(0, len(ids), _SCORING_BATCH_SIZE):
            positions = np.arange(start, min(start + _SCORING_BATCH_SIZE, len(ids)))
            windows = self.network.windows(ids, offsets, positions)
            log_probs[positions] = self.network.log_probabilities(
                windows, ids[positions]
            )

        class_ids = ids - len(self.vocabulary)
        byte_log_probs = self.model.byte_log_probabilities
        rare_tokens = tokens.take(positions := np.flatnonzero(class_ids >= 0))
        log_probs[positions] -= np.log(self.model.class_uses)[class_ids[positions]]
        rare_bytes, byte_offsets = flatten_text_bytes(rare_tokens)
        fallback_log_probs = (
            np.add.reduceat(byte_log_probs[rare_bytes], byte_offsets[:-1])
            + byte_log_probs[_TOKEN_END_BYTE]
        )
        fallback_log_counts = (
            fallback_log_probs + math.log(self.model.unseen_uses)
        ).astype(np.float32)
        rare_entries = pa.StructArray.from_arrays(
            [rare_tokens.cast(pa.binary()), pa.array(fallback_log_counts)],
            ["token", "if_unseen"],
        )
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return [
            pa.array(np.diff(offsets)),
            pa.array(np.bincount(row_indices, log_probs, len(texts)), "double"),
            pa.ListArray.from_arrays(
                np.searchsorted(positions, offsets).astype(np.int32), rare_entries
            ),
        ]


def _make_shard_trainer(get_scorer: Callable[[], _TextScorer]):
    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on one shard and yield the weight delta, with a count of 1 appended for averaging."""
        network = rng = None
        for batch in split_text_batches(batches):
            network = network or WindowNetwork(
                get_scorer().model.tree, get_scorer().model.weights
            )
            rng = rng or np.random.default_rng(batch["shard"][0].as_py())
            tokens, offsets = tokenize(batch["text"])
            ids = get_scorer().ids(tokens)
            masked_positions = rng.choice(
                len(ids), math.ceil(MASK_RATE * len(ids)), replace=False
            )
            for start in range(0, len(masked_positions), MINIBATCH_SIZE):
                positions = masked_positions[start : start + MINIBATCH_SIZE]
                network.learn(network.windows(ids, offsets, positions), ids[positions])
        if network:
            yield to_partial_sum_batch(
                np.append(network.weights - get_scorer().model.weights, 1).astype("f2")
            )

    return train_shard


def _init_model_from_counts(docs: DataFrame, vocabulary_size: int) -> LanguageModel:
    """Build an untrained model from token counts and the byte frequencies within tokens."""

    def count_tokens_and_bytes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def to_count_batch(is_byte: bool, tokens: pa.Array, counts) -> pa.RecordBatch:
            columns = [
                pa.repeat(is_byte, len(tokens)),
                tokens.cast(pa.binary()),
                counts,
            ]
            return pa.record_batch(columns, names=["is_byte", "token", "uses"])

        byte_counts = np.zeros(256, np.int64)
        for batch in split_text_batches(batches, 4 << 20):
            tokens, _ = tokenize(batch["text"])
            byte_counts += np.bincount(flatten_text_bytes(tokens)[0], minlength=256)
            byte_counts[_TOKEN_END_BYTE] += len(tokens)
            yield to_count_batch(False, *tokens.value_counts().flatten())
        yield to_count_batch(
            True,
            pa.array([bytes([byte]) for byte in range(256)]),
            pa.array(byte_counts),
        )

    if vocabulary_size < 1:
        raise ValueError("vocabulary_size must be at least 1")
    counts = materialize_compact(
        docs.select(utf8_text())
        .mapInArrow(count_tokens_and_bytes, "is_byte boolean, token binary, uses long")
        .groupBy("is_byte", "token")
        .agg(F.sum("uses").alias("uses"))
    )
    byte_counts = np.ones(256)
    for row in counts.filter("is_byte").collect():
        byte_counts[row.token[0]] += row.uses
    token_counts = counts.filter(~F.col("is_byte")).select("token", "uses")
    in_vocabulary = F.octet_length("token") <= MAX_TOKEN_BYTES
    if vocabulary_counts := _most_frequent_tokens(
        token_counts.filter(in_vocabulary), vocabulary_size
    ):
        last_token, min_count = next(reversed(vocabulary_counts.items()))
        in_vocabulary &= (F.col("uses") > min_count) | (F.col("uses") == min_count) & (
            F.col("token") <= last_token
        )
    rare_counts = token_counts.filter(~in_vocabulary)

    # Good-Turing smoothing: estimate the frequency of unseen tokens from the number of singletons.
    unseen_count = (
        max(1, token_counts.filter(F.col("uses") == 1).count()) / RARE_CLASSES
    )
    class_counts = np.full(RARE_CLASSES, unseen_count)
    for class_id, total in (
        rare_counts.groupBy(F.crc32("token") % RARE_CLASSES).sum("uses").collect()
    ):
        class_counts[class_id] += total
    tree = HuffmanTree(np.array([*vocabulary_counts.values(), *class_counts]))
    byte_log_probs = np.log(byte_counts / byte_counts.sum())
    weights = WindowNetwork(tree).weights
    predictor = Predictor(
        tuple(vocabulary_counts),
        class_counts,
        unseen_count,
        tree,
        byte_log_probs,
        weights,
    )
    return LanguageModel(predictor, rare_counts)


def _most_frequent_tokens(counts: DataFrame, top_k: int) -> dict[bytes, int]:
    """Return the `top_k` most frequent tokens and their counts.

    A histogram determines the cutoff first, so that each task need not send its own top-k rows.
    """
    log_bucket = F.floor(4 * F.log2("uses"))
    cumulative_size = 0
    cutoff = 0
    for cutoff, bucket_size in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bucket_size) >= top_k:
            break
    top_tokens = (
        counts.filter(log_bucket >= cutoff)
        .orderBy(F.desc("uses"), "token")
        .limit(top_k)
    )
    return {bytes(row.token): row.uses for row in top_tokens.collect()}

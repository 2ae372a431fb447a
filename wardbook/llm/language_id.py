"""Identify the language of texts with a byte-level bidirectional recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from wardbook.llm import gru
from wardbook.llm.arrays import chunk_slices, unnest_indices, encode_utf8
from wardbook.llm.frames import end_phase, deterministic_uniform
from wardbook.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 4_000

_MAX_LANGUAGES = 2_000
_SEGMENT_BYTES = 64
_SEGMENT_BATCH_SIZE = 512
_ROUNDS, _BATCH, _LEARNING_RATE = 5, 64, 0.03
# Weight deltas are quantized to integer multiples of this, so their sum is order-independent.
_WEIGHT_UNIT = 2.0**-24
_HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and `score`: the most likely language and its probability.

        The full `text` is split into consecutive segments, and per-byte language probabilities are
        averaged over all of them. The score of a mixed-language text therefore approximates the
        fraction written in its main language. Ties go to the first entry in `languages`.

        A text that is null or has no letters gets `und` with score 0, as does every text if the
        model had no training data. No other column is read, and no shuffle is required.
        """
        if self.network is None:
            return documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )

        def predict(texts: pa.Array) -> pa.Array:
            pooled = np.concatenate(
                [self._pool(texts[rows]) for rows in chunk_slices(texts)]
            )
            scores = pooled.max(axis=1)
            top_languages = np.take(self.languages, pooled.argmax(axis=1))
            labels = np.where(scores > 0, top_languages, UNDETERMINED)
            return pa.StructArray.from_arrays(
                [labels, scores.round(5)], ["language", "score"]
            )

        valid_text = when(col("text").rlike(_HAS_LETTER), col("text"))
        prediction = arrow_udf(predict, "language string, score double")(valid_text)
        return documents.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def _pool(self, texts: pa.Array) -> np.ndarray:
        """Return the mean probability of each language over the bytes of each text."""
        encoded = encode_utf8(texts)
        segments, text_indices = _split_into_segments(encoded)
        sums = np.zeros((len(encoded), len(self.languages)))
        for start in range(0, len(text_indices), _SEGMENT_BATCH_SIZE):
            batch = slice(start, start + _SEGMENT_BATCH_SIZE)
            np.add.at(
                sums,
                text_indices[batch],
                self.network.probabilities(segments[batch].T).sum(0).T,
            )
        return sums / np.maximum([[len(text)] for text in encoded], 1)


@scratch_scope()
def train_language_model(
    documents: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    hidden_units: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` on the full texts from `sample_training_documents`.

    Training runs `steps` steps, split over a few rounds. Each round shuffles one shard of the
    segments into partitions of bounded size, trains one task per partition from the same weights,
    and averages the results. Longer texts thus produce more partitions, and neither a task nor the
    driver has to hold all segments.

    The model depends only on the distinct labelled texts and the seed. If there are no such texts,
    as with empty input, the model has no languages.
    """
    sample = sample_training_documents(documents, max_documents, seed)
    languages, segments = build_training_segments(sample)
    if not languages:
        return LanguageModel((), None)
    learning_rates = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False)
    rates_by_round = np.array_split(learning_rates, min(_ROUNDS, steps))
    total_partitions = -(-segments.count() // (len(rates_by_round[0]) * _BATCH))
    n_shards = min(total_partitions, len(rates_by_round))
    n_partitions = -(-total_partitions // n_shards)
    network = gru.Network.random(
        hidden_units, len(languages), np.random.default_rng(seed)
    )
    for round_index, round_rates in enumerate(rates_by_round):
        shard = segments.where(pmod("draw", lit(n_shards)) == round_index % n_shards)
        partitioned = shard.repartitionById(
            n_partitions, pmod(F.hash("draw"), lit(n_partitions))
        )
        network = _train_and_average(network, partitioned, round_rates)
    return LanguageModel(languages, network)


def sample_training_documents(
    documents: DataFrame, max_documents: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_documents` distinct texts, returning `lang`, `text` and a random `draw`.

    The sample is stratified about equally by language, as far as the data allows. Every language
    gets at least one text, even if that exceeds the limit. Texts are deduplicated and never
    truncated. Rows with a null language or no letters are ignored.
    """
    labelled = documents.select(
        "lang", "text", deterministic_uniform(seed, "lang", "text").alias("draw")
    )
    valid = labelled.where(col("lang").isNotNull() & col("text").rlike(_HAS_LETTER))
    sample_keys = end_phase(valid.select("lang", "draw").distinct())
    language_stats = materialize(
        sample_keys.groupBy("lang").agg(
            count("*").alias("n"), F.min("draw").alias("least")
        )
    )
    if (n_languages := language_stats.count()) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {_MAX_LANGUAGES} different values"
        )
    expected_rank = (col("draw") - col("least")) * col("n")
    ranked = sample_keys.join(broadcast(language_stats), "lang").orderBy(
        expected_rank, "draw", "lang"
    )
    selected_keys = ranked.limit(max(max_documents, n_languages)).select("lang", "draw")
    return end_phase(
        labelled.join(broadcast(selected_keys), ["lang", "draw"]).distinct()
    )


def build_training_segments(sample: DataFrame) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages, and each `segment` with its `language` index and random `draw`.

    Languages with less text than average are oversampled to balance the classes.
    """
    n_segments = F.sum(ceil(octet_length("text") / _SEGMENT_BYTES))
    sizes = dict(sorted(sample.groupBy("lang").agg(n_segments).collect()))
    languages = tuple(sizes)
    repeats = [
        max(sum(sizes.values()) // (len(sizes) * size), 1) for size in sizes.values()
    ]

    def split_texts(texts: pa.Array) -> pa.Array:
        width = _SEGMENT_BYTES
        segments = [
            [text[i : i + width] for i in range(0, len(text), width)]
            for text in encode_utf8(texts)
        ]
        return pa.array(segments, pa.list_(pa.binary()))

    language_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    copies = sequence(lit(1), get(lit(repeats).cast("array<long>"), "language"))
    segments = posexplode(arrow_udf(split_texts, "array<binary>")("text")).alias(
        "nth", "segment"
    )
    return languages, materialize(
        sample.select("draw", language_index.cast("int").alias("language"), segments)
        .withColumn("copy", explode(copies))
        .select("language", "segment", xxhash64("draw", "nth", "copy").alias("draw"))
    )


def _train_and_average(
    network: gru.Network, segments: DataFrame, learning_rates: np.ndarray
) -> gru.Network:
    """Train a copy of `network` on each partition of `segments` and average the weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            partition = pa.concat_batches(batches).sort_by("draw")
            sequences = _split_into_segments(encode_utf8(partition["segment"]))[0].T
            labels = partition["language"].to_numpy()
            trained_weights = np.concatenate(
                gru.descend(network, sequences, labels, learning_rates, _BATCH), None
            )
            deltas = np.rint(
                (trained_weights - np.concatenate(network, None)) / _WEIGHT_UNIT
            ).astype(np.int64)
            yield pa.record_batch({"place": np.arange(len(deltas)), "units": deltas})

    deltas_by_weight = segments.mapInArrow(
        train_partition, "place long, units long"
    ).groupBy("place")
    mean_deltas = deltas_by_weight.agg(
        (F.sum("units") / count("*") * _WEIGHT_UNIT).cast("float")
    ).toArrow()
    end_offsets = np.cumsum([weights.size for weights in network])
    updates = np.split(mean_deltas.sort_by("place")[1].to_numpy(), end_offsets[:-1])
    return gru.Network(
        *(
            weights + update.reshape(weights.shape)
            for update, weights in zip(updates, network)
        )
    )


def _split_into_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-length segments, returned with each segment's text index."""
    lengths = np.array([len(text) for text in texts])
    text_indices, segment_indices = unnest_indices(-(-lengths // _SEGMENT_BYTES))
    valid_mask = (
        np.arange(_SEGMENT_BYTES)
        < (lengths[text_indices] - segment_indices * _SEGMENT_BYTES)[:, None]
    )
    segments = np.full(valid_mask.shape, gru.PADDING_TOKEN, np.int16)
    segments[valid_mask] = np.frombuffer(b"".join(texts), np.uint8)
    return segments, text_indices

"""Score documents for toxicity and point to the sentences that cause it.

Only whole documents carry labels. Each sentence gets a probability from its
words, and a document is toxic unless all its sentences are harmless (noisy-or),
so training on document labels teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.tables import written
from claimlens.llm.text_blocks import LOWER_CODES, TextBlock, Words, blocks

#: At most this many labelled documents train the model; the driver holds their telling words as numbers.
TRAINING_ROWS = 10_000
FEATURE_BITS = 18
STEPS = 150
#: Pull of each word's weight towards 0; low, since few sentences hold an offending word.
SHRINKAGE = 0.02
#: A word counts only if toxic documents hold it more often than chance by so many standard deviations.
MIN_EVIDENCE = 4.0

_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Sentences:
    """The distinct words of each sentence of a block, as feature numbers."""

    features: np.ndarray
    starts: np.ndarray  # where each sentence's features start
    text: np.ndarray  # text of each sentence
    spans: np.ndarray  # bytes of each sentence in its text: from its first word to the end of its last

    @classmethod
    def of(cls, block: TextBlock) -> Sentences:
        words = Words.of(block, _BETWEEN_WORDS)
        features = (words.hashes(LOWER_CODES) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        ended = np.cumsum(_SENTENCE_END[block.data])[words.starts] if len(words) else words.starts
        new = np.ones(len(words), dtype=bool)
        new[1:] = (np.diff(ended) > 0) | (np.diff(words.text) > 0)
        starts = np.flatnonzero(new)
        last = np.append(starts[1:], len(words))[: len(starts)] - 1
        text = words.text[starts]
        spans = np.stack([words.starts[starts], words.ends[last]], 1) - block.bounds[text][:, None]
        sentence = np.cumsum(new) - 1
        distinct = np.unique((sentence << FEATURE_BITS) | features)
        starts = np.searchsorted(distinct, np.arange(len(starts)) << FEATURE_BITS)
        return cls(distinct & ((1 << FEATURE_BITS) - 1), starts, text, spans)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word feature, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        if not len(sentences.starts):
            return np.zeros(0)
        return _sigmoid(np.add.reduceat(self.weights[sentences.features], sentences.starts) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Fit sentence weights to document labels.

    At most ``TRAINING_ROWS`` labelled documents are used, the first by a hash
    of their id. NULL labels and labels without a document are passed over;
    without any labelled document every score is 0.
    """
    marks = labels.where(F.col(toxic_col).isNotNull()).groupBy(id_col).agg(F.max(toxic_col).cast("int").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("toxic", "text")
    words = written(rows.mapInArrow(_training_rows, "toxic int, features array<int>, starts array<int>"), "training-words")
    vocabulary = _telling_words(words)
    return _fit(words.mapInArrow(_told_by(vocabulary), "toxic int, sentences int, sentence array<int>, word array<int>").toArrow(), vocabulary)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, texts = batch.columns
        for block in blocks(texts):
            sentences = Sentences.of(block)
            texts_of_words = np.repeat(sentences.text, np.diff(np.append(sentences.starts, len(sentences.features))))
            word_bounds = np.searchsorted(texts_of_words, np.arange(len(block) + 1))
            sentence_bounds = np.searchsorted(sentences.text, np.arange(len(block) + 1))
            local = sentences.starts - word_bounds[sentences.text]
            lists = [
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
                for bounds, values in ((word_bounds, sentences.features), (sentence_bounds, local))
            ]
            yield pa.record_batch([toxic.slice(block.first, len(block)), *lists], names=["toxic", "features", "starts"])


def _telling_words(words: DataFrame) -> np.ndarray:
    """Words that toxic documents hold markedly more often than others, ascending; the rest would only fit noise."""
    toxic_share = words.agg(F.avg("toxic")).first()[0] or 0.0
    held = words.select("toxic", F.explode(F.array_distinct("features")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("found"))
    expected = F.col("n") * F.lit(toxic_share)
    telling = held.where(F.col("found") - expected > MIN_EVIDENCE * F.sqrt(expected + 0.1))
    return np.sort(telling.select("word").toArrow()["word"].to_numpy())


def _told_by(vocabulary: np.ndarray):
    """Reduce each document to its number of sentences, and the vocabulary's words with the sentences that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences, words = [], []
            for features, starts in zip(batch["features"], batch["starts"], strict=True):
                features, starts = features.values.to_numpy(), starts.values.to_numpy()
                used = np.flatnonzero(np.isin(features, vocabulary))
                sentences.append(np.searchsorted(starts, used, "right") - 1)
                words.append(np.searchsorted(vocabulary, features[used]))
            lists = [pa.array(found, pa.list_(pa.int32())) for found in (sentences, words)]
            n = pc.list_value_length(batch["starts"])
            yield pa.record_batch([batch["toxic"], n, *lists], names=["toxic", "sentences", "sentence", "word"])

    return run


def _fit(table: pa.Table, vocabulary: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the document labels by gradient ascent (Adam)."""
    size = 1 << FEATURE_BITS
    toxic, sentences = table["toxic"].to_numpy().astype(float), table["sentences"].to_numpy()
    if not sentences.sum():
        return ToxicityModel(np.zeros(size), -30.0)
    doc = np.repeat(np.arange(len(sentences)), sentences)
    lists = table["sentence"].combine_chunks()
    sentence = lists.flatten().to_numpy() + np.repeat(np.cumsum(sentences) - sentences, pc.list_value_length(lists).to_numpy())
    word = table["word"].combine_chunks().flatten().to_numpy()

    parameters = np.zeros(len(vocabulary) + 1)  # the last is the bias
    parameters[-1] = -6.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        scores = _sigmoid(np.bincount(sentence, parameters[word], len(doc)) + parameters[-1])
        harmless = np.bincount(doc, np.log1p(-scores), len(toxic))
        pull = np.where(toxic > 0, np.exp(harmless) / np.maximum(-np.expm1(harmless), 1e-9), -1.0)
        slope = pull[doc] * scores
        gradient = np.append(np.bincount(word, slope[sentence], len(vocabulary)) - SHRINKAGE * parameters[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters += 0.2 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size)
    weights[vocabulary] = parameters[:-1]
    return ToxicityModel(weights, float(parameters[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, and list its offending sentences.

    Returns ``id_col``, ``score`` (0 to 1) and ``offending``: the byte span
    and score of each sentence that alone scores 0.5 or more. NULL and empty
    texts score 0. Repeated ids stay separate rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** FEATURE_BITS weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for block in blocks(texts):
                sentences = Sentences.of(block)
                scores = shared.value.sentence_scores(sentences)
                harmless = np.bincount(sentences.text, np.log1p(-scores), len(block)).astype(float)
                worst = np.flatnonzero(scores >= 0.5)
                spans = sentences.spans[worst]
                found = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1]), pa.array(scores[worst])], ["start", "end", "score"])
                bounds = np.searchsorted(sentences.text[worst], np.arange(len(block) + 1))
                offending = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)
                yield pa.record_batch([ids.slice(block.first, len(block)), pa.array(-np.expm1(harmless)), offending], names=["id", "score", "offending"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    added = T._parse_datatype_string("score double, offending array<struct<start: bigint, end: bigint, score: double>>")
    return narrow.mapInArrow(run, T.StructType([narrow.schema["id"], *added.fields])).withColumnRenamed("id", id_col)

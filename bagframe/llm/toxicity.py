"""Toxicity filtering with a convolutional classifier and per-language thresholds."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from bagframe.llm.arrays import to_binary_array, from_binary_array
from bagframe.llm.convolution import NetworkSettings, TextCNN, hash_words, train_network
from bagframe.llm.corpus import Corpus, unwrap_row
from bagframe.llm.thresholds import DEFAULT_THRESHOLD, calibrate_thresholds
from bagframe.llm.workers import text_udf
from bagframe.operators.joins import join_lookup
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import Scratch

# Texts larger than the sample's byte budget divided by this value are excluded from training, but still scored.
FEWEST_IN_FULL_SAMPLE = 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Training runs in one process on at most ``sample_documents`` full texts totalling at most ``sample_bytes``.

    One in ``calibrate_one_in`` labelled documents is always held out, and all unsampled labelled documents are used
    to calibrate the thresholds. These maximise F-``beta`` for each language with enough examples.
    """

    sample_documents: int = 12_000
    sample_bytes: int = 32 << 20
    calibrate_one_in: int = 5
    beta: float = 1.0
    min_examples_per_language: int = 20
    network: NetworkSettings = field(default_factory=NetworkSettings)


def _clean_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.where("doc_id is not null and toxic is not null")
    return non_null_labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    )


def _hashed_words(texts: pa.Array) -> pa.Array:
    return to_binary_array(*hash_words(texts))


def _stratified_sample(
    corpus: Corpus, labelled: DataFrame, settings: ToxicitySettings, scratch: Scratch
) -> DataFrame:
    """Sample full texts, alternating labels, within the row and byte limits. Hash ordering makes it deterministic."""
    eligible = labelled.withColumn("draw", xxhash64("doc")).where(
        pmod("draw", settings.calibrate_one_in) != 0
    )
    non_toxic, toxic = (
        eligible.where(f"label = {y}").orderBy("draw").limit(settings.sample_documents)
        for y in (0, 1)
    )
    candidates = scratch.store(
        corpus.texts.join(broadcast(non_toxic.union(toxic)), "doc")
    )
    sizes = candidates.selectExpr(
        "doc", "label", "draw", "zeroifnull(octet_length(text)) as n_bytes"
    )
    sizes = (
        sizes.where(col("n_bytes") <= settings.sample_bytes // FEWEST_IN_FULL_SAMPLE)
        .toArrow()
        .to_pandas()
    )
    interleaved = sizes.assign(turn=sizes.groupby("label").draw.rank()).sort_values(
        ["turn", "label"]
    )
    sampled_ids = interleaved[
        interleaved.n_bytes.cumsum() <= settings.sample_bytes
    ].doc.head(settings.sample_documents)
    return candidates.join(
        broadcast(
            create_local_dataframe(
                candidates.sparkSession, zip(sampled_ids), "doc long"
            )
        ),
        "doc",
        "left_semi",
    )


def _train(
    sample: DataFrame, labelled: DataFrame, settings: NetworkSettings
) -> TextCNN:
    """Train the network, weighting each class by its inverse sampling rate so that scores reflect the true prior."""
    examples = sample.select(
        "doc", "label", text_udf(_hashed_words, "binary")("text").alias("words")
    ).toArrow()
    examples = examples.sort_by("doc")
    labels = examples["label"].to_numpy()
    class_counts = dict(labelled.groupBy("label").count().collect())
    class_weights = np.array(
        [
            class_counts.get(label, 0) / max(np.sum(labels == label), 1)
            for label in (0, 1)
        ]
    )
    sample_weights = (
        class_weights[labels] * len(labels) / max(sum(class_counts.values()), 1)
    )
    return train_network(
        *from_binary_array(examples["words"], np.int32),
        labels,
        sample_weights,
        settings,
    )


def toxicity_score(text: Column | str, network: TextCNN) -> Column:
    """Return the probability that a text is toxic, computed from its full content alone."""
    broadcast_network = SparkSession.active().sparkContext.broadcast(network)

    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_network.value.probabilities(*hash_words(texts)))

    return text_udf(toxicity, "double")(text)


def _score_corpus(
    corpus: Corpus, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Compute the ``score`` and ``threshold`` of every ``doc`` without shuffling any text."""
    with Scratch(labels.sparkSession) as scratch:
        ids = corpus.documents.select("doc", "row.doc_id")
        labelled = scratch.store(
            ids.join(_clean_labels(labels), "doc_id").select("doc", "label")
        )
        sample = _stratified_sample(corpus, labelled, settings, scratch)
        score = toxicity_score("row.text", _train(sample, labelled, settings.network))
        language = coalesce("row.lang", lit(""))
        scored = scratch.store(
            corpus.documents.select("doc", language.alias("lang"), score.alias("score"))
        )
        held_out = labelled.join(sample, "doc", "left_anti").join(scored, "doc")
        thresholds = calibrate_thresholds(
            held_out, "lang", settings.beta, settings.min_examples_per_language
        )
        with_thresholds = join_lookup(
            scored, thresholds, ["lang"], row_key="doc"
        ).fillna(DEFAULT_THRESHOLD, ["threshold"])
        return scratch.keep(
            with_thresholds.selectExpr(
                "doc", "score", "threshold", "score >= threshold as rejected"
            )
        )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``), and add ``score``, ``threshold`` and ``rejected`` to all rows.

    The score depends only on the full text; ``lang`` only selects the threshold, which defaults to 0.5 for a
    language with too few labels. A null language or text is treated as an empty string. Null labels are ignored,
    conflicting labels resolve to toxic, and nothing is rejected if there are no labels. Rows with the same id and
    text count as one document. Other columns pass through.
    """
    corpus = Corpus.of(documents)
    result_columns = {name: col(name) for name in ("score", "threshold", "rejected")}
    return corpus.annotate(_score_corpus(corpus, labels, settings), **result_columns)


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the rows that ``classify_toxicity`` does not reject, with their original columns."""
    corpus = Corpus.of(documents)
    return unwrap_row(
        corpus.rows.join(
            _score_corpus(corpus, labels, settings).where("rejected"),
            "doc",
            "left_anti",
        )
    )

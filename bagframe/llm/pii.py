"""PII detection and redaction: generators emit overlapping candidate spans, and a GBT classifier selects among them."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    reverse,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bagframe.llm.corpus import Corpus
from bagframe.llm.pii_candidates import CANDIDATE_GENERATORS, PII_KINDS
from bagframe.llm.pii_examples import PII_SPANS_TYPE, generate_synthetic_examples
from bagframe.llm.thresholds import DEFAULT_THRESHOLD, calibrate_thresholds
from bagframe.llm.workers import add_library_to_worker_path, text_udf
from bagframe.sources.workspace import checkpoint

CONTEXT_CHARS = 24
CANDIDATES_PER_BATCH = 10_000
TRAINING_PARTITION_ROWS = 50_000
CALIBRATION_MODULUS = 4

GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 6,
    "stepSize": 0.3,
    "minInstancesPerNode": 3,
    "seed": 0,
}

CANDIDATE_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "checks_out": pa.bool_(),
        "is_certain": pa.bool_(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)

# Keywords that typically precede each kind of PII, and those that precede a non-sensitive number or code.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|host|login|client",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|cell|telefon",
    "iban": "iban|account|konto|compte|cuenta",
    "ssn": "ssn|social security",
    "birth_date": "born|birth|birthday|dob|geboren",
    "secret": "token|key|secret|password|passwd|pwd|bearer",
}
NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|id|version|commit|sha256|md5|checksum"
)

# API key prefixes used by well-known services.
API_KEY_PREFIXES = "sk[-_]|gh[pousr]_|AKIA|xox[abp]-"


def _iter_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
    texts = batch["text"].fill_null("")
    triggers = {generator.trigger for generator in CANDIDATE_GENERATORS}
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in triggers
    }
    for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)):
        doc = batch["doc"][row].as_py()
        text = texts[row].as_py()
        seen = set()
        for generator in (
            generator
            for generator in CANDIDATE_GENERATORS
            if trigger_masks[generator.trigger][row]
        ):
            for candidate in generator.candidates(text):
                kind, start, end, *_ = candidate
                if (kind, start, end) not in seen:
                    seen.add((kind, start, end))
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    after = text[end : end + CONTEXT_CHARS]
                    yield doc, *candidate, text[start:end], before, after


def _generate_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batched(_iter_candidates(batch), CANDIDATES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=CANDIDATE_SCHEMA)


def _is_preceded_by_keyword(keywords: str) -> Column:
    """Return whether one of the keywords precedes the value, with at most one other word in between."""
    return col("before").rlike(rf"(?i)(?<![a-z])({keywords})\W+([a-z]+\W+)?$")


def _build_feature_vector() -> Column:
    value, kind = col("value"), col("kind")
    count_patterns = (
        "[0-9]",
        "[0-9]+",
        r"\p{L}",
        r"\p{Lu}",
        " ",
        "-",
        "[.]",
        "[()]",
        "/",
        ":",
    )
    format_features = [
        col("checks_out"),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(
            length(regexp_extract(column, "[0-9]+", 0))
            for column in (value, reverse(value))
        ),
        *(
            value.rlike(f"^({prefix})")
            for prefix in (r"\+", "0", "[3-6]", API_KEY_PREFIXES)
        ),
    ]
    context_features = [
        coalesce(
            *(
                when(kind == name, _is_preceded_by_keyword(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        _is_preceded_by_keyword(NON_PII_KEYWORDS),
        *(
            col("before").rlike(suffix + "$")
            for suffix in ("[0-9)] ", "[0-9)][./-]?", "[:=] ?[\"']?")
        ),
        *(
            col("after").rlike("^" + prefix)
            for prefix in (" [0-9(]", "[./-][0-9]", " [0-9]{1,4}([^0-9.]|$)")
        ),
    ]
    features = [
        *(kind == name for name in PII_KINDS),
        *format_features,
        *context_features,
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _candidates(texts: DataFrame) -> DataFrame:
    add_library_to_worker_path(texts.sparkSession)
    candidates = texts.mapInArrow(
        _generate_candidate_batches, from_arrow_schema(CANDIDATE_SCHEMA)
    )
    return candidates.select(
        "doc",
        "kind",
        "start",
        "end",
        "is_certain",
        _build_feature_vector().alias("features"),
    )


def _with_scores(
    classifier: GBTClassificationModel, candidates: DataFrame
) -> DataFrame:
    return classifier.transform(candidates).withColumn(
        "score", vector_to_array(col("probability"))[1]
    )


@dataclass(frozen=True)
class SpanModel:
    """A GBT classifier that scores candidates on format and context features, with a score threshold per PII kind."""

    trees: GBTClassificationModel
    thresholds: Mapping[str, float]

    @classmethod
    def fit(cls, annotated_df: DataFrame, beta: float = 1.0) -> "SpanModel":
        """Train on documents annotated with ground-truth ``spans`` (``kind``, ``start``, ``end``).

        A candidate is labeled positive if it exactly matches one of the spans. A quarter of the documents is held
        out from training and used to calibrate each kind's threshold for the best F-``beta`` score.
        """
        corpus = Corpus.of(annotated_df)
        span_key = ["doc", "kind", "start", "end"]
        ground_truth = corpus.documents.selectExpr(
            "doc", "inline(row.spans)", "1 as label"
        ).distinct()
        labeled_df = checkpoint(
            _candidates(corpus.texts)
            .join(ground_truth, span_key, "left")
            .fillna(0, ["label"])
        )
        is_held_out = pmod(xxhash64("doc"), CALIBRATION_MODULUS) == 0
        train_df = labeled_df.where(~is_held_out)
        if not (n_rows := train_df.count()):
            raise ValueError("The annotated documents hold no candidate to learn from")
        sorted_df = train_df.repartition(
            math.ceil(n_rows / TRAINING_PARTITION_ROWS), *span_key
        ).sortWithinPartitions(*span_key)
        classifier = GBTClassifier(**GBT_PARAMS).fit(
            sorted_df.coalesce(math.ceil(n_rows / TRAINING_PARTITION_ROWS))
        )
        thresholds = calibrate_thresholds(
            _with_scores(classifier, labeled_df.where(is_held_out)), "kind", beta
        )
        return cls(classifier, dict(thresholds.collect()))

    def accepted(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that are certain or meet their kind's threshold, with a ``score`` column added."""
        thresholds = (
            when(col("kind") == kind, self.thresholds.get(kind, DEFAULT_THRESHOLD))
            for kind in PII_KINDS
        )
        meets_threshold = col("score") >= coalesce(*thresholds)
        return _with_scores(self.trees, candidates).where(
            col("is_certain") | meets_threshold
        )


def _select_non_overlapping(candidates: list[dict]) -> list[dict]:
    """Keep all certain spans, then greedily add the rest by descending score, skipping any that overlap a kept span."""
    covered = bytearray(max(span["end"] for span in candidates))
    selected = []
    for span in sorted(
        candidates,
        key=lambda span: (
            not span["is_certain"],
            -span["score"],
            span["start"] - span["end"],
        ),
    ):
        start, end = span["start"], span["end"]
        if span["is_certain"] or 1 not in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            selected.append(span)
    return sorted(
        selected, key=lambda span: (PII_KINDS.index(span["kind"]), span["start"])
    )


def _resolve_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(
        pa.struct([CANDIDATE_SCHEMA.field(name) for name in ("kind", "start", "end")])
    )
    for batch in batches:
        selected = pa.array(
            (
                _select_non_overlapping(candidates.as_py())
                for candidates in batch["rivals"]
            ),
            batch["rivals"].type,
        )
        certain_spans = pa.array(
            ([span for span in row.as_py() if span["is_certain"]] for row in selected),
            spans_type,
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "spans": selected.cast(spans_type),
                "certain_spans": certain_spans,
            }
        )


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str | None, text_spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in sorted(
            text_spans or (), key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if parts else text

    return pa.array(map(redact, texts.to_pylist(), spans.to_pylist()), pa.string())


def detect_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add the PII ``spans`` found in ``text``, and ``redacted_text``, which replaces them with tags like ``[EMAIL]``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points (end exclusive). Spans are sorted by kind
    and start. ``certain_spans`` holds those matched by a strict pattern. They are always kept and may overlap, whereas
    spans selected by the model never overlap another. If no model is given, one is trained on the output of
    ``generate_synthetic_examples``.

    A null or empty text has no spans and is left unchanged. Rows with the same id and text count as one document.
    Other columns pass through. Texts are shuffled only if the caller selects ``text`` or ``redacted_text``.
    """
    model = model or SpanModel.fit(generate_synthetic_examples(documents.sparkSession))
    corpus = Corpus.of(documents)
    detections = (
        model.accepted(_candidates(corpus.texts))
        .groupBy("doc")
        .agg(
            sort_array(
                collect_list(struct("kind", "start", "end", "is_certain", "score"))
            ).alias("rivals")
        )
        .mapInArrow(
            _resolve_overlaps,
            f"doc long, spans {PII_SPANS_TYPE}, certain_spans {PII_SPANS_TYPE}",
        )
    )
    span_columns = {
        name: coalesce(name, array().cast(PII_SPANS_TYPE))
        for name in ("spans", "certain_spans")
    }
    return corpus.annotate(
        detections,
        **span_columns,
        redacted_text=text_udf(_redacted, "string")("row.text", "spans"),
    )

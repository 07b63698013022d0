"""Finding and redacting personal data, with built-in Spark functions only and without a shuffle.

Strict formats are always redacted. Loose generators propose many more spans, which gradient-boosted
trees judge by their format and context. The trees are fitted once to a bounded set of examples and
then compiled into a Spark expression, together with their calibration and a threshold per kind.
"""

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    from_json,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from recallyard.llm.expressions import exclusive_scan, bind_once
from recallyard.llm.learners import (
    Linear,
    Tree,
    fit_boosted_trees,
    fit_calibration,
    sigmoid,
)
from recallyard.llm.pii_examples import generate_example_sentences
from recallyard.llm.pii_patterns import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    PII_KINDS,
    CANDIDATE_RECOGNIZERS,
    find_all_matches,
    extract_match_features,
)

_TREES, _DEPTH = 24, 5
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Calibrated tree ensemble that predicts a span's PII probability, with per-kind thresholds."""

    trees: list[Tree]
    calibration: Linear
    thresholds: list[float]

    def chance_sql(self, features: str) -> str:
        raw_score_sql = " + ".join(tree.as_sql(features) for tree in self.trees)
        slope = float(self.calibration.weights[0])
        bias = self.calibration.bias
        return f"1 / (1 + exp(-(({raw_score_sql}) * {slope!r}D + {bias!r}D)))"


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add `pii_spans` and `redacted_text`, replacing each span with its kind, e.g. `[EMAIL]`.

    Each span has a `kind`, `start` and `end` offsets in code points (end exclusive), a `score`, and
    a `certain` flag for high-confidence matches. Spans are sorted by start, then in `PII_KINDS`
    order. High-confidence spans are always retained, even if they overlap; any other span is
    dropped if it is nested in an earlier or higher-scoring one. Overlapping spans are redacted as
    one. A null text yields no spans and an empty string. The default model is trained on the
    output of `generate_example_sentences`.
    """
    model = model or default_span_model(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    confidence_fields = [lit(1.0).alias("score"), lit(True).alias("certain")]
    high_confidence_spans = transform(
        find_all_matches(text, HIGH_CONFIDENCE_RECOGNIZERS),
        lambda match: struct(*_span_fields(match), *confidence_fields),
    )
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    predicted_spans_sql = f"""
        filter(
            transform(pii_spans, span -> struct(
                span.kind, span.start, span.end,
                {model.chance_sql("span.features")} AS score, false AS certain)),
            span -> span.score >= array({thresholds})[span.kind])
    """
    return (
        docs.withColumn("pii_spans", _find_candidate_spans(text))
        .withColumn(
            "pii_spans",
            _drop_nested_spans(
                concat(high_confidence_spans, expr(predicted_spans_sql))
            ),
        )
        .withColumn("redacted_text", _redact_spans(text, col("pii_spans")))
    )


def train_span_model(
    examples: DataFrame, min_precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model to texts whose personal data is marked in `spans`, structs of `start` and `end`.

    It uses at most `max_candidates` proposed spans, drawn by a hash. A quarter of the texts are
    held out, to calibrate the scores and to set each kind's threshold: the lowest from one half up
    at which the share `min_precision` of the redactions are right.
    """
    candidates = examples.select(
        xxhash64("text").alias("draw"),
        "spans",
        inline(_find_candidate_spans(col("text"))),
    )
    is_pii = expr(
        "exists(spans, span -> span.start <= start AND end <= span.end) <=> true"
    )
    rows = (
        candidates.select("draw", "kind", "start", "features", is_pii.alias("label"))
        .orderBy("draw", "kind", "start")
        .limit(max_candidates)
        .collect()
    )
    text_hashes, kinds, features, labels = (
        np.array([row[name] for row in rows])
        for name in ("draw", "kind", "features", "label")
    )
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0
    if min(len(set(labels[mask])) for mask in (is_holdout, ~is_holdout)) < 2:
        raise ValueError(
            "Too few examples: both personal and harmless spans are needed"
        )

    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], _TREES, _DEPTH
    )
    kinds, labels = kinds[is_holdout], labels[is_holdout]
    scores = sum(tree.predict(features[is_holdout]) for tree in trees)
    calibration = fit_calibration(scores, labels)
    probabilities = sigmoid(calibration.log_odds(scores[:, None]))
    thresholds = [
        _find_lowest_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in range(len(PII_KINDS))
    ]
    return SpanModel(trees, calibration, thresholds)


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    examples = [
        {"text": text, "spans": [{"start": start, "end": end}]}
        for text, start, end in generate_example_sentences()
    ]
    schema = "array<struct<text: string, spans: array<struct<start: int, end: int>>>>"
    examples_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(examples)), schema))
    )
    return train_span_model(examples_df)


def _find_lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            break
    return float(threshold)


def _span_fields(match: Column) -> list[Column]:
    end = match["start"] + length(match["value"])
    return [
        match["kind"].alias("kind"),
        match["start"].alias("start"),
        end.alias("end"),
    ]


def _find_candidate_spans(text: Column) -> Column:
    return transform(
        find_all_matches(text, CANDIDATE_RECOGNIZERS),
        lambda match: struct(
            *_span_fields(match), extract_match_features(match).alias("features")
        ),
    )


def _sort_spans(spans: Column, *fields: str) -> Column:
    """Sort spans by `fields`; prefix a field with a minus sign for descending order."""

    def add_sort_key(span: Column) -> Column:
        keys = [-span[name[1:]] if name[0] == "-" else span[name] for name in fields]
        return struct(array(*keys).alias("key"), span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop nested spans unless they are high-confidence, and map kind indices to names."""

    def nullify_nested(sorted_spans: Column) -> Column:
        return zip_with(
            sorted_spans,
            exclusive_scan(sorted_spans["end"], greatest),
            lambda span, max_prev_end: when(
                span["certain"] | (span["end"] > max_prev_end), span
            ),
        )

    retained_spans = array_compact(
        bind_once(_sort_spans(spans, "start", "-end", "-score"), nullify_nested)
    )
    return transform(
        _sort_spans(retained_spans, "start", "kind"),
        lambda span: span.withField("kind", lit(list(PII_KINDS))[span["kind"]]),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with labels. Slices in UTF-32, since code point lookup in UTF-8 is O(n)."""

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so decoding does not strip one at the start of the slice.
            part = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        def build_segment(span: Column, max_prev_end: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            start = span["start"]
            return when(
                start >= max_prev_end, concat(slice_text(max_prev_end, start), label)
            )

        segments = zip_with(
            spans, exclusive_scan(spans["end"], greatest), build_segment
        )
        return concat(
            array_join(segments, ""), slice_text(array_max(spans["end"]), length(text))
        )

    return when(size(spans) > 0, bind_once(encode(text, "UTF-32"), redact)).otherwise(
        text
    )

"""Queries that run each operator on a folder of Parquet tables and return one row per document.

The folder contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `benchmark`
(`item_id`, `text`), `labels` (`doc_id`, `quality`) and `pages` (`page_id`, `url`, `html`). Large
outputs are reported as SHA-256 digests, so that two runs can be compared without storing them.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from recallyard.llm.bpe import decode_tokens, encode_texts
from recallyard.llm.decontamination import decontaminate
from recallyard.llm.exact_dedup import exact_duplicates
from recallyard.llm.html_extraction import extract_main_text
from recallyard.llm.line_dedup import drop_repeated_lines
from recallyard.llm.near_dedup import near_duplicates
from recallyard.llm.pii import redact_personal_data
from recallyard.llm.pii_patterns import HIGH_CONFIDENCE_RECOGNIZERS
from recallyard.llm.quality import score_quality, train_quality_model
from recallyard.llm.shingles import ShingleSimilarity
from recallyard.llm.substring_dedup import drop_repeated_substrings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_multilingual_rank_path(folder: str | None = None) -> str:
    """Return the path of the multilingual BPE rank file. `folder` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    overlap = decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, marking the latest document (largest id) in each group as kept."""
    return exact_duplicates(_read_texts(spark, folder), keep="largest")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary, then decode the tokens."""
    rank_path = get_multilingual_rank_path()
    encoded = encode_texts(_read_texts(spark, folder), rank_path, packed=True)
    return decode_tokens(encoded.drop("text"), rank_path).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates using a Jaccard threshold of 0.85 on three-word shingles."""
    return near_duplicates(
        _read_texts(spark, folder), ShingleSimilarity(shingle_words=3, threshold=0.85)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of removing substrings of 50 or more bytes seen in an earlier document."""
    return drop_repeated_substrings(
        _read_texts(spark, folder), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model co-trained on the same corpus."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", "kept")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of removing every copy of lines found in ten or more documents."""
    cleaned = drop_repeated_lines(
        _read_texts(spark, folder), min_documents=10, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(clean_text, 256) AS kept_sha256"
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of personal data; the counts and the digest cover the certain ones."""

    def serialize_spans(spans: str) -> Column:
        formatted = f"transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return array_join(expr(formatted), ",")

    confident_spans = "filter(pii_spans, span -> span.certain)"
    counts = [
        expr(
            f"bigint(size(filter({confident_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in (recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS)
    ]
    return redact_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *counts,
        sha2(serialize_spans(confident_spans), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


# DuckDB SQL reference implementations, used to validate some of the queries above.

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""

BOILERPLATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

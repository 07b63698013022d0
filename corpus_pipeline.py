"""A five-stage pipeline that converts raw documents to token ids.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns.
The first stage drops null and blank texts, and the third drops duplicate rows. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from recallyard.llm.bpe import encode_texts
from recallyard.llm.decontamination import decontaminate
from recallyard.llm.line_dedup import drop_repeated_lines
from recallyard.llm.near_dedup import drop_near_duplicates
from recallyard.llm.quality import score_quality, train_quality_model
from recallyard.llm.queries import get_multilingual_rank_path, read_table
from recallyard.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the documents and their labels."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(_set_aside(docs, "text", "source", "lang", "n_chars"), model)
    return _restore_input_columns(scored.filter("kept"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least ten documents, keeping the first occurrence.

    Modified documents have `n_chars` recomputed and are dropped if they become blank.
    """
    cleaned = drop_repeated_lines(
        _set_aside(docs, "doc_id", "text", "n_chars"), keep_first=True
    )
    is_modified = col("n_dropped") > 0
    updated = cleaned.filter(~is_modified | col("clean_text").rlike(r"\S")).withColumns(
        {
            "text": when(is_modified, col("clean_text")).otherwise(col("text")),
            "n_chars": when(is_modified, length("clean_text")).otherwise(
                col("n_chars")
            ),
        }
    )
    return _restore_input_columns(updated, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    The entire document is dropped because line removal may have left fragments of the benchmark
    item that are too short to detect.
    """
    flagged = decontaminate(
        _set_aside(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with the multilingual vocabulary, adding `token_ids` and `n_tokens`."""
    return encode_texts(docs, get_multilingual_rank_path())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _set_aside(docs: DataFrame, *required: str) -> DataFrame:
    """Select the required columns and pack the rest into a struct the operator will not modify."""
    others = [
        "`" + name.replace("`", "``") + "`"
        for name in docs.columns
        if name not in required
    ]
    return docs.select(*required, struct(*others).alias("others"))


def _restore_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the struct created by `_set_aside` and drop any columns the operator added."""
    packed_cols = df.schema["others"].dataType.names
    return df.select(
        [
            df["others"][name].alias(name) if name in packed_cols else name
            for name in docs.columns
        ]
    )

"""Prepare training tokens from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All stages except the last
preserve their input columns, regardless of name, and every stage returns empty output for empty input. Texts are
processed in full, with no length limit.
"""

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.bpe import encode_documents
from feedloom.llm.frames import unwrap_struct
from feedloom.llm.jobs import read_corpus_table, training_mixture
from feedloom.llm.minhash_dedup import drop_near_duplicates
from feedloom.llm.quality_rules import drop_low_quality
from feedloom.llm.shingles import ShingleSimilarity
from feedloom.llm.substring_dedup import remove_repeated_passages
from feedloom.workspace import stage, unstage


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are kept."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with a null id or no words are kept."""
    return drop_near_duplicates(
        docs, ShingleSimilarity(shingle_words=5, min_percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but their first document, and drop documents emptied as a result.

    ``n_chars``, if present, is recomputed for shortened texts. Rows with a null text or id pass through unchanged,
    and duplicate rows are not deduplicated against each other.
    """
    wrapped_docs = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS row")
    deduplicated = remove_repeated_passages(wrapped_docs).where(
        r"removed_words = 0 OR text RLIKE r'\S'"
    )
    overrides = (
        {"n_chars": "IF(removed_words = 0, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unwrap_struct(deduplicated, text="text", **overrides).to(
        docs.schema.toNullable()
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled copies keep their id; texts with no words are dropped."""
    return training_mixture(docs).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, including duplicates. Null texts have no tokens."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir), stage_name)
        if previous_docs is not source_docs:
            unstage(previous_docs)
    return docs

"""Jobs that run each operator on a full table from a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.bpe import round_trip_documents
from feedloom.llm.chat_format import format_conversations, parse_formatted_examples
from feedloom.llm.collocations import mine_collocations
from feedloom.llm.compression_classifier import fit_compression_classifier
from feedloom.llm.embedding_dedup import near_duplicate_vectors
from feedloom.llm.exact_dedup import mark_exact_duplicates
from feedloom.llm.fixed_point import scaled_deviation, to_fixed_point
from feedloom.llm.html_extraction import extract_main_text
from feedloom.llm.language_model import train_language_model
from feedloom.llm.minhash_dedup import find_near_duplicates
from feedloom.llm.mixing import Mixture, mix_sources
from feedloom.llm.quality_rules import BASE_RULES, evaluate_documents
from feedloom.llm.shingles import ShingleSimilarity
from feedloom.llm.substring_dedup import remove_repeated_passages
from feedloom.llm.whitening import fit_whitening, identity_error
from feedloom.workspace import stage


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label ``embeddings`` with a cosine similarity of at least 0.98, and keep one per group."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for ``documents``, flagging those that fail either base rule and those that pass all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"), report=metrics
    )
    return evaluated_df.selectExpr(
        "doc_id", *metrics, f"{' OR '.join(BASE_RULES.values())} AS base_failed", "kept"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``documents`` that share at least 80 percent of their two-word shingles, and keep one per group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, ShingleSimilarity(shingle_words=2, min_percent=80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a classifier trained on four of five folds of ``labels``; 0.3 or more is positive."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT {held_out}")
    scored_df = fit_compression_classifier(documents, labels).score(documents)
    return scored_df.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "saving",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a language model trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.where(f"NOT {held_out}"))
    train_tokens = f"{model.vocabulary.token_count}L AS train_tokens"
    return model.score(documents).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse each example back, and compute SHA-256 digests of its turns and loss text."""
    serialized_turns = r"concat_ws('', transform(turns, one -> concat(one.role, '\n', one.text, '\n')))"
    return parse_formatted_examples(format_conversations(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "escaped_turns",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier ``documents``, and report removals per document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all ``documents`` and compute SHA-256 digests of the token ids and their decoded bytes."""
    return round_trip_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def training_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two copies per document."""
    return mix_sources(documents, weights=(5, 2, 1), budget=1.5, max_copies=2)


def mixture_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each row of ``documents`` contributes to the training mixture."""
    return training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).allocation()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid ``embeddings`` to fixed point and return their top eight whitened components, one per row.

    Entries are quantized to ``floor(1024 * entry) + 100000``; vectors that could overflow int64 are dropped.
    ``deviation`` is the squared distance from the mean, multiplied by ``n`` squared to make it an integer. It is null
    on int64 overflow, which occurs at a few million vectors; ``wide_deviation`` holds up to 38 digits.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = fit_whitening(embeddings, components=8, convert=to_fixed_point)
    deviation = scaled_deviation(embeddings, whitening.moments).alias("wide_deviation")
    whitened_df = stage(
        whitening.apply(embeddings).select("vec_id", "whitened", deviation), "whitened"
    )
    explained_ratios = ", ".join(f"{ratio}D" for ratio in whitening.explained)
    return whitened_df.selectExpr(
        "vec_id", "wide_deviation", "posexplode(whitened) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{whitening.moments.count}L AS n",
        "try_cast(wide_deviation AS BIGINT) AS deviation",
        "whitened",
        f"double(array({explained_ratios})[place]) AS explained",
        f"{identity_error(whitened_df)}D AS identity_error",
        "wide_deviation",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``documents`` that are identical after whitespace normalization, and keep one per group."""
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive phrases that occur at least ten times, for each language in ``documents``."""
    return mine_collocations(
        read_corpus_table(spark, data_dir, "documents"), top=2000, min_count=10
    )


def _in_fold(fold: int, *, of: int) -> str:
    """Build a reproducible SQL predicate for fold membership by hashing ``doc_id``. Null ids belong to no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % {of} <=> {fold})"

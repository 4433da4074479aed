"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.chat import format_conversations, turns_to_events
from tickerloom.llm.chat_audit import compute_conversation_digests
from tickerloom.llm.collocations import mine_collocations, top_collocations
from tickerloom.llm.decontamination import find_leaks, split_items
from tickerloom.llm.language_id import fit_language_model, identify_languages
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tickerloom.llm.manifest import (
    build_manifest,
    build_inclusion_proofs,
    verify_proofs,
)
from tickerloom.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tickerloom.llm.neighbours import build_index, find_nearest_neighbours
from tickerloom.llm.quality import (
    LogRatioModel,
    fit_log_ratio_model,
    evaluate_quality,
    mark_trusted,
)
from tickerloom.llm.records import read_token_records, write_token_records
from tickerloom.llm.simhash import find_near_duplicate_groups
from tickerloom.llm.token_counts import count_tokens, load_unigram_model
from tickerloom.llm.token_ids import get_tokenizer_path
from tickerloom.session import apply_runtime_settings, generate_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
EOS_TOKEN_ID = 0
PHRASES_PER_LANGUAGE = 2000

# Query every 100th vector for its 10 nearest neighbours, pruning twice as aggressively as exact search allows.
IS_QUERY = "vec_id % 100 = 0"
N_NEIGHBOURS = 10
PRUNING_FACTOR = 2.0

# The licence report lists the word positions of these notices, in addition to the labels of all matches.
BASE_LICENSE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")

# Hold out 20% of the documents from training to evaluate the language identification model.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 <=> 0"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    apply_runtime_settings(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LogRatioModel:
    """Fit the quality model, using documents labelled high-quality and not toxic as the trusted set."""
    trusted_df = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return fit_log_ratio_model(mark_trusted(docs, trusted_df))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(read_corpus_table(spark, data_dir, "benchmark"))


def build_training_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS
    )


def export_and_verify(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token records to ``output_dir``, then read back each record's offset, length and checksum."""
    write_token_records(
        docs, output_dir, get_tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    records_df = read_token_records(docs.sparkSession, output_dir)
    return records_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5x the corpus size, using each document at most twice."""
    return build_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).allotments(MIX_BUDGET)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram tokenizer with a public 32,000-piece vocabulary."""
    model = load_unigram_model(
        get_tokenizer_path("piece_bpe_32k.model"), scores_are_ranks=True
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item it contains."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        load_benchmark_items(spark, data_dir),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_token_weights(label_by_markup(pages_df)))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notices, all its licence labels, and its reuse restriction level as ``score``."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.selectExpr(
        "*",
        f"filter(notices, notice -> notice.phrase IN {BASE_LICENSE_NOTICES}) AS base",
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "restriction AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, its log-likelihood ratio and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_quality_model(spark, docs, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all documents outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records to the shared scratch directory and summarize each written record."""
    return export_and_verify(
        read_corpus_table(spark, data_dir, "documents"),
        generate_scratch_path(spark, "token-records"),
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations and return counts and digests of each one's turns and loss text."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return compute_conversation_digests(format_conversations(turns_to_events(turns_df)))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return top_collocations(
        mine_collocations(read_corpus_table(spark, data_dir, "documents")),
        PHRASES_PER_LANGUAGE,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours among all vectors for each vector whose ID is divisible by 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter(IS_QUERY),
        N_NEIGHBOURS,
        PRUNING_FACTOR,
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the Merkle manifest and the root recomputed from its inclusion proof."""
    return verify_proofs(
        build_inclusion_proofs(
            build_manifest(read_corpus_table(spark, data_dir, "documents"))
        )
    )

"""Document quality filtering based on text heuristics and a likelihood ratio against trusted documents.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models the trusted
documents and another the raw corpus, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). A document's score is the mean log ratio of its n-grams.

All logic is written as Spark SQL expressions. Fitting shuffles one row per bucket per task, and
scoring requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.texts import sample_by_hash, let_expr, words

# Log ratios are stored as integer thousandths so that sums are exact and results are deterministic.
_SCALE = 1000

_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails if it has fewer than ``min_words`` words, more than ``max_repeat_percent`` percent of its
    words in repeated n-grams of ``repeat_window`` words, or a mean log ratio below ``min_log_ratio``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LogRatioModel:
    """The log ratio of trusted to raw probability for each hash bucket, in thousandths."""

    log_ratios: tuple[int, ...]


def _tokenize_expr(text_col: str) -> str:
    """Build a tokenizer expression that keeps case and punctuation runs, since both signal low-quality text."""
    return rf"regexp_extract_all(coalesce({text_col}, ''), r'[^\s\p{{Punct}}]+|\p{{Punct}}+', 0)"


def _unigram_bucket_expr(token_col: str, buckets: int) -> str:
    if buckets.bit_count() != 1:
        raise ValueError("The number of buckets must be a power of two.")
    return f"(hash({token_col}) & {buckets - 1})"


def _bigram_bucket_expr(left_bucket: str, right_bucket: str, buckets: int) -> str:
    """Bucket a bigram by the difference of its unigram buckets, so all repeated-token bigrams share bucket 0."""
    return f"(({left_bucket} - {right_bucket}) & {buckets - 1})"


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 100_000
) -> DataFrame:
    """Return each ``text``, flagged ``trusted`` if its ``doc_id`` is in a sample of ``max_trusted`` trusted IDs."""
    sampled_ids_df = sample_by_hash(
        trusted_ids.select("doc_id"), "doc_id", max_trusted
    ).distinct()
    joined_df = docs.select("doc_id", "text").join(
        broadcast(derive_columns(sampled_ids_df, trusted="true")), "doc_id", "left"
    )
    return joined_df.selectExpr("text", "trusted IS NOT NULL AS trusted")


def fit_log_ratio_model(
    labelled_df: DataFrame, buckets: int = 1 << 16, pseudo_count: float = 5.0
) -> LogRatioModel:
    """Fit the model by counting n-grams over all ``text`` values and the ``trusted`` subset in a single pass.

    Each bucket's trusted count is compared with the count expected from the raw corpus. ``pseudo_count``
    is added to both (additive smoothing), which shrinks sparse buckets towards a ratio of 1. If there is
    no trusted text, all ratios are 1 and only the heuristic rules reject documents.
    """
    token_pairs_df = labelled_df.selectExpr(
        "trusted", f"{_tokenize_expr('text')} AS tokens"
    ).selectExpr(
        "trusted",
        "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (token, next)",
    )
    token_bucket, next_bucket = (
        _unigram_bucket_expr(token_col, buckets) for token_col in ("token", "next")
    )
    bigram_bucket = f"if(next IS NULL, NULL, {_bigram_bucket_expr(token_bucket, next_bucket, buckets)})"
    ngrams_df = token_pairs_df.selectExpr(
        "trusted", f"explode(array({token_bucket}, {bigram_bucket})) AS bucket"
    ).dropna(subset="bucket")
    counts_df = aggregate_by(
        ngrams_df, ["bucket"], raw="count(*)", seen="count_if(trusted)"
    )
    expected_count = "raw * (sum(seen) OVER () / sum(raw) OVER ())"
    log_ratio = f"ln((seen + {pseudo_count}D) / ({expected_count} + {pseudo_count}D))"
    log_ratio_by_bucket = dict(
        counts_df.selectExpr(
            "bucket", f"CAST(round({_SCALE} * {log_ratio}) AS int)"
        ).collect()
    )
    return LogRatioModel(
        tuple(log_ratio_by_bucket.get(bucket, 0) for bucket in range(buckets))
    )


def _mean_log_ratio_expr(unigrams: str, bigrams: str, model: LogRatioModel) -> str:
    lookup_array = (
        f"CAST(split('{','.join(map(str, model.log_ratios))}', ',') AS array<bigint>)"
    )
    total = " + ".join(
        f"aggregate({ngrams}, 0L, (total, gram) -> total + ratios[gram])"
        for ngrams in (unigrams, bigrams)
    )
    return let_expr(
        "ratios",
        lookup_array,
        f"({total}) / {_SCALE}D / greatest(size({unigrams}) + size({bigrams}), 1)",
    )


def _has_repeated_ngram_expr(unigrams: str, bigrams: str, length: int) -> str:
    """Build a check for duplicate hashes among n-grams of ``length`` tokens, combining shorter n-grams' hashes."""
    hashes, current_length = (bigrams, 2) if length > 1 else (unigrams, 1)
    while current_length < length:
        step = min(current_length, length - current_length)
        combined_hashes = f"zip_with(runs, slice(runs, {step + 1}, size(runs)), (earlier, later) -> xxhash64(earlier, later))"
        hashes = let_expr("runs", hashes, combined_hashes)
        current_length = current_length + step
    return let_expr("hashes", hashes, "size(array_distinct(hashes)) < size(hashes)")


def _repeated_word_count_expr(text_col: str, window: int) -> str:
    """Build an expression that counts the words covered by repeated n-grams of ``window`` words, found by sorting."""
    ngram_words = ", ".join(f"all_words[i + {offset}]" for offset in range(window))
    first_words = f"slice(all_words, 1, greatest(size(all_words) - {window - 1}, 0))"
    sorted_ngrams = f"sort_array(transform({first_words}, (word, i) -> struct(concat_ws(' ', {ngram_words}) AS run, i AS start)))"
    duplicates = "filter(runs, (this, k) -> this.run = get(runs, k - 1).run OR this.run = get(runs, k + 1).run)"
    starts = let_expr(
        "runs",
        let_expr("all_words", words(text_col), sorted_ngrams),
        f"sort_array(transform({duplicates}, this -> this.start))",
    )
    newly_covered = (
        f"transform(starts, (start, k) -> least({window}, start - get(starts, k - 1)))"
    )
    return let_expr(
        "starts",
        starts,
        f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
    )


def _duplicate_line_count_expr(text_col: str) -> str:
    """Build an expression that counts the non-blank lines that duplicate an earlier line."""
    lines = rf"filter(split(coalesce({text_col}, ''), '\n'), line -> line RLIKE r'\S')"
    return let_expr(
        "lines", lines, "CAST(size(lines) - size(array_distinct(lines)) AS bigint)"
    )


def _quality_struct_expr(
    text_col: str, model: LogRatioModel, rules: QualityRules
) -> str:
    """Build a struct expression with the quality metrics and the pass/fail flags."""
    buckets = len(model.log_ratios)
    left_buckets, right_buckets = (
        f"slice(singles, {start}, greatest(size(singles) - 1, 0))" for start in (1, 2)
    )
    # A repeated word n-gram implies a repeated token n-gram, so this pre-check skips the word comparison for most texts.
    may_repeat = _has_repeated_ngram_expr("singles", "pairs", rules.repeat_window)
    bindings = {
        "spaced": rf"trim(regexp_replace(coalesce({text_col}, ''), r'\s\s+|[\t-\r]', ' '))",
        "word_chars": "CAST(length(replace(spaced, ' ')) AS bigint)",
        "n_words": "length(spaced) - word_chars + least(word_chars, 1)",
        "singles": f"transform({_tokenize_expr(text_col)}, token -> {_unigram_bucket_expr('token', buckets)})",
        "pairs": f"zip_with({left_buckets}, {right_buckets}, (earlier, later) -> {_bigram_bucket_expr('earlier', 'later', buckets)})",
        "log_ratio": _mean_log_ratio_expr("singles", "pairs", model),
        "n_repeat_words": f"if({may_repeat}, {_repeated_word_count_expr(text_col, rules.repeat_window)}, 0L)",
        "base_failed": f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        "kept": f"NOT base_failed AND log_ratio >= {rules.min_log_ratio}D",
    }
    struct_expr = (
        f"struct({', '.join(f'{name} AS {name}' for name in _QUALITY_COLUMNS)})"
    )
    for name, value in reversed(bindings.items()):
        struct_expr = let_expr(name, value, struct_expr)
    return struct_expr


def evaluate_quality(
    docs: DataFrame, model: LogRatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's text statistics, ``base_failed`` (heuristic rules), ``kept`` and ``log_ratio``.

    Null and empty texts get 0 for every metric and fail. Rows are evaluated independently, regardless of ID,
    and text is never truncated. Only ``doc_id`` and ``text`` are read, and empty input yields empty output.
    """
    scored_df = docs.selectExpr(
        "doc_id",
        "CAST(regexp_count(coalesce(text, ''), '[#*$%&|<>]') AS bigint) AS n_symbols",
        f"{_duplicate_line_count_expr('text')} AS n_dup_lines",
        f"inline(array({_quality_struct_expr('text', model, rules)}))",
    )
    return scored_df.select(
        "doc_id",
        *_QUALITY_COLUMNS[:2],
        "n_symbols",
        "n_dup_lines",
        *_QUALITY_COLUMNS[2:],
    )


def filter_by_quality(
    docs: DataFrame, model: LogRatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return docs.filter(f"{_quality_struct_expr('text', model, rules)}.kept")

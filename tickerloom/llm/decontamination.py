"""Detect benchmark contamination in training documents.

Benchmark items are indexed for BM25, with questions and answers indexed separately. Every document passage is
a query that retrieves all items above a score threshold. Each candidate is then verified by its question and
answer overlap with the text around the passage. The corpus is scanned without a shuffle; only leaks are emitted.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.bm25 import BlockMaxIndex, build_bm25_postings
from tickerloom.llm.texts import (
    DOCUMENT_SORT_KEY,
    filter_texts,
    prepare_arrow_input,
    let_expr,
    map_texts,
    cache_per_worker,
    sorted_distinct,
    iter_text_chunks,
    words,
)
from tickerloom.session import broadcast_if_small, materialize

# Maximum words per indexed segment. Passages are twice this long and use it as their stride,
# so a copied segment always falls entirely within one passage.
SEGMENT_WORDS = 64

# Target words per broadcast index shard, and the number of shards a task holds and searches per corpus scan.
SHARD_WORDS, SHARDS_PER_SCAN = 1_000_000, 4

# Kana and ideographs are written without spaces, so each character is its own term.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TERM_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_EVIDENCE_SCHEMA = "passage_start bigint, bm25_share double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for retrieving and verifying leaked benchmark items.

    An item is a candidate if one of its segments reaches ``min_bm25_share`` of its BM25 self-score.
    A question or answer matches if at least ``min_overlap`` of its words are covered by n-grams of length
    ``run_words`` that also occur in the document. The item has leaked if both parts match, or if one
    matches with at least ``min_words_alone`` words, which is too many to be a coincidence.
    """

    min_bm25_share: float = 0.5
    run_words: int = 3
    min_overlap: float = 0.7
    min_words_alone: int = 10


def terms_of(text: bytes) -> list[str]:
    """Tokenize text into alphanumeric terms after NFKC normalization and case folding."""
    return _TERM_PATTERN.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Derive ``question`` and ``answer`` columns for items that have only an ``item_id`` and a ``text``.

    The answer is the text after the last "Answer:", falling back to the last question mark followed by
    text. If neither exists, the item is treated as a completion task and its last third is the answer.
    """
    when_clauses = [
        f"WHEN text RLIKE r'{pattern}' THEN transform(array(1, 2), n -> regexp_extract(text, r'{pattern}', n))"
        for pattern in (r"(?is)^(.*)\banswer:(.*)", r"(?s)^(.*\?)(\s*\S.*)")
    ]
    fallback_expr = (
        "array(slice(parts, 1, asked), slice(parts, asked + 1, size(parts)))"
    )
    fallback_expr = let_expr(
        "parts",
        words("text"),
        let_expr("asked", "size(parts) - int(size(parts) / 3)", fallback_expr),
    )
    parts_expr = f"CASE {' '.join(when_clauses)} ELSE transform({fallback_expr}, half -> array_join(half, ' ')) END"
    parts_df = benchmark.selectExpr("item_id", f"{parts_expr} AS parts")
    return parts_df.selectExpr("item_id", "parts[0] AS question", "parts[1] AS answer")


def _count_shared_words(part: list[int], context: list[int], ngram_size: int) -> int:
    """Count the words of a question or answer covered by n-grams that also occur in ``context``."""
    n = min(ngram_size, len(part))
    context_ngrams = set(zip(*[context[offset:] for offset in range(n)]))
    part_ngrams = enumerate(zip(*[part[offset:] for offset in range(n)]))
    return len(
        {
            start + offset
            for start, ngram in part_ngrams
            if ngram in context_ngrams
            for offset in range(n)
        }
    )


class _IndexShard:
    """One shard of the benchmark index, used to search documents for the items it holds."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        postings = items["postings"].combine_chunks()
        segments, terms, impacts = postings.flatten().flatten()
        terms = terms.dictionary_encode()
        self._numbers = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        self._parts = []
        for part in (items[name].combine_chunks() for name in ("question", "answer")):
            # A part too short to be indexed may contain terms that are missing from the postings.
            part_terms = part.flatten().to_pylist()
            term_ids = np.array(
                [
                    self._numbers.setdefault(term, len(self._numbers))
                    for term in part_terms
                ],
                np.int32,
            )
            self._parts.append(
                (term_ids, np.append(0, part.value_lengths().to_numpy().cumsum()))
            )
        self._n_indexed = len(terms.dictionary)
        keys = pc.list_parent_indices(postings).to_numpy() << 32 | segments.to_numpy()
        keys, entry_ids = np.unique(keys, return_inverse=True)
        self._item_of_entry = (keys >> 32).tolist()
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(),
            entry_ids,
            impacts.to_numpy(),
            rules.min_bm25_share,
        )

    def _retrieve(self, docs: list[list[int]]) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with every passage and yield (document index, passage start, item index, score)."""
        # Pad each document to whole segments with unknown terms, plus one segment to separate it from the next.
        padded = [
            doc + [-1] * (SEGMENT_WORDS + -len(doc) % SEGMENT_WORDS) for doc in docs
        ]
        doc_starts = np.cumsum([0, *map(len, padded)])
        term_ids = np.fromiter(chain.from_iterable(padded), np.int64, doc_starts[-1])
        positions = np.flatnonzero((term_ids >= 0) & (term_ids < self._n_indexed))
        pairs = sorted_distinct(positions // SEGMENT_WORDS << 32 | term_ids[positions])
        is_continuation = np.ones(len(term_ids) // SEGMENT_WORDS + 1, bool)
        is_continuation[doc_starts // SEGMENT_WORDS] = False
        pairs = sorted_distinct(
            np.concatenate([pairs, pairs[is_continuation[pairs >> 32]] - (1 << 32)])
        )

        for passage, entry_id, score in self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF
        ):
            doc_idx = (
                int(np.searchsorted(doc_starts, passage * SEGMENT_WORDS, "right")) - 1
            )
            yield doc_idx, passage * SEGMENT_WORDS - int(
                doc_starts[doc_idx]
            ), self._item_of_entry[entry_id], score

    def _verify(self, doc: list[int], start: int, item_idx: int) -> list[float] | None:
        """Return the question and answer overlap ratios around a passage, or None if it is not a leak."""
        rules = self._rules
        parts = [
            term_ids[offsets[item_idx] : offsets[item_idx + 1]].tolist()
            for term_ids, offsets in self._parts
        ]
        margin = sum(map(len, parts))
        context = doc[max(start - margin, 0) : start + 2 * SEGMENT_WORDS + margin]
        shared_counts = [
            _count_shared_words(part, context, rules.run_words) for part in parts
        ]
        matched_counts = [
            count
            for count, part in zip(shared_counts, parts)
            if count >= rules.min_overlap * len(part)
        ]
        if (
            len(matched_counts) == len(parts)
            or sum(matched_counts) >= rules.min_words_alone
        ):
            return [
                count / max(len(part), 1) for count, part in zip(shared_counts, parts)
            ]
        return None

    def confirmed(self, texts: list[list[str]]) -> dict[tuple[int, int], tuple]:
        """Map each leak's (text index, item index) to the evidence from its highest-scoring verified passage."""
        docs = [list(map(self._numbers.get, terms, repeat(-1))) for terms in texts]
        best_matches = {}
        for doc_idx, start, item_idx, score in sorted(
            self._retrieve(docs), key=lambda match: -round(match[3], 9)
        ):
            if (doc_idx, item_idx) not in best_matches and (
                overlaps := self._verify(docs[doc_idx], start, item_idx)
            ):
                best_matches[doc_idx, item_idx] = (start, round(score, 9), *overlaps)
        return best_matches

    def leaks(
        self, doc_ids: pa.Array, texts: list[list[str]]
    ) -> Iterator[pa.RecordBatch]:
        if best_matches := self.confirmed(texts):
            names = [
                "doc_id",
                "item_id",
                *[column.split()[0] for column in _EVIDENCE_SCHEMA.split(", ")],
            ]
            doc_indices, item_indices = map(list, zip(*best_matches))
            evidence = map(pa.array, zip(*best_matches.values()))
            yield pa.record_batch(
                [
                    doc_ids.take(doc_indices),
                    self._item_ids.take(item_indices),
                    *evidence,
                ],
                names=names,
            )


# Called inside tasks to load the index shards for one corpus scan.
_ShardLoader = Callable[[], list[_IndexShard]]


def _index_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per distinct non-empty ``item``, with its question and answer terms and ``postings``.

    Each part long enough to count as a leak on its own is segmented separately. A shorter part only counts
    together with the other, so it is not indexed. If both are short, they are concatenated into one segment.
    """

    def tokenize(texts: list[bytes]) -> list[tuple]:
        return [(terms_of(text),) for text in texts]

    items = items.select("item_id", "question", "answer").distinct()
    items = map_texts(
        items,
        lambda: tokenize,
        "question array<string>",
        ["item_id", "answer"],
        "question",
    )
    items = map_texts(
        items,
        lambda: tokenize,
        "answer array<string>",
        ["item_id", "question"],
        "answer",
    )
    items = materialize(
        derive_columns(
            items,
            item="monotonically_increasing_id()",
            n_words="size(question) + size(answer)",
        )
    )

    long_parts_expr = f"filter(array(question, answer), part -> size(part) >= {rules.min_words_alone})"
    parts_df = items.selectExpr(
        "item",
        f"posexplode(if(size({long_parts_expr}) > 0, {long_parts_expr}, array(question || answer))) AS (part, terms)",
    )
    terms_df = parts_df.selectExpr(
        "item", "part", "size(terms) AS n_terms", "posexplode(terms) AS (place, term)"
    )
    terms_df = derive_columns(
        terms_df,
        segment=f"2 * (place * ceil(n_terms / {SEGMENT_WORDS}) DIV n_terms) + part",
    )
    postings_df = build_bm25_postings(terms_df, ["item", "segment"])
    item_postings_df = aggregate_by(
        postings_df,
        ["item"],
        postings="sort_array(collect_list(struct(segment, term, impact)))",
    )
    return materialize(items.join(item_postings_df, "item"))


def _plan_scans(
    index_df: DataFrame, rules: LeakRules, shard_words: int
) -> Iterator[_ShardLoader]:
    """Split the index into shards of about ``shard_words`` words and yield one shard loader per corpus scan.

    Shards are broadcast as Arrow arrays, and each Python worker builds their posting lists only once.
    """

    def make_loader(shard_broadcasts: list[Broadcast]) -> _ShardLoader:
        return cache_per_worker(
            spark,
            lambda: [
                _IndexShard(broadcast.value, rules) for broadcast in shard_broadcasts
            ],
        )

    spark = index_df.sparkSession
    n_shards = index_df.selectExpr(
        f"coalesce(ceil(sum(n_words) / {shard_words}), 0)"
    ).first()[0]
    shard_tables = (
        index_df.filter(f"pmod(xxhash64(item), {n_shards}) = {shard_id}").toArrow()
        for shard_id in range(n_shards)
    )
    broadcasts = (
        spark.sparkContext.broadcast(table) for table in shard_tables if len(table)
    )
    while scan_broadcasts := list(islice(broadcasts, SHARDS_PER_SCAN)):
        yield make_loader(scan_broadcasts)


def _scan_for_leaks(
    docs: DataFrame, index_df: DataFrame, shard_loaders: Iterator[_ShardLoader]
) -> DataFrame:
    """Run one corpus scan per loader and union the leaks. A scan tokenizes each text once for all its shards."""

    def run_scan(load_shards: _ShardLoader) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                terms = list(map(terms_of, chunk["utf8"].to_pylist()))
                for shard in load_shards():
                    yield from shard.leaks(chunk["doc_id"], terms)

        return materialize(texts_df.mapInArrow(search_partition, schema))

    texts_df = prepare_arrow_input(docs, ["doc_id"])
    schema = StructType(
        [
            texts_df.schema["doc_id"],
            index_df.schema["item_id"],
            *StructType.fromDDL(_EVIDENCE_SCHEMA),
        ]
    )
    return reduce(
        DataFrame.unionByName,
        map(run_scan, shard_loaders),
        docs.sparkSession.createDataFrame([], schema).limit(0),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item, with the evidence from the best-matching passage.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. It is broadcast in shards of about
    ``shard_words`` words, with several shards searched per corpus scan. Sharding does not affect the result.

    An item missing its question or answer is matched on the other part. Items and texts without words
    never match. Duplicate items are deduplicated, but duplicate documents each produce their own rows.
    Texts and items are never truncated, and no other columns are read.
    """
    index_df = _index_items(items, rules)
    return _scan_for_leaks(docs, index_df, _plan_scans(index_df, rules, shard_words))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Drop the rows that leak a benchmark item and return the rest unchanged.

    Each row is evaluated on its own text, even if its id is null or duplicated. The first scan filters rows
    as they are read, so it needs no shuffle however many leak. Only leaks from additional scans are
    computed up front and removed with an anti join.
    """

    def compute_clean_mask(texts: list[bytes]) -> list[bool]:
        terms = list(map(terms_of, texts))
        contaminated_indices = {
            doc_idx for shard in first_loader() for doc_idx, _ in shard.confirmed(terms)
        }
        return [doc_idx not in contaminated_indices for doc_idx in range(len(texts))]

    index_df = _index_items(items, rules)
    shard_loaders = _plan_scans(index_df, rules, shard_words)
    first_loader = next(shard_loaders, None)
    additional_leaks_df = _scan_for_leaks(
        docs.selectExpr(f"{DOCUMENT_SORT_KEY} AS doc_id", "text"),
        index_df,
        shard_loaders,
    )
    if not additional_leaks_df.isEmpty():
        contaminated_keys_df = broadcast_if_small(
            additional_leaks_df.selectExpr("doc_id AS key").distinct()
        )
        keyed_df = docs.selectExpr("struct(*) AS doc", f"{DOCUMENT_SORT_KEY} AS key")
        docs = keyed_df.join(contaminated_keys_df, "key", "left_anti").select("doc.*")
    return filter_texts(docs, compute_clean_mask) if first_loader else docs

"""Collocation mining: find phrases whose parts co-occur more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.phrase_chunks import build_dictionary
from tickerloom.llm.phrase_counts import count_phrases
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import with_row_number
from tickerloom.session import materialize


@dataclass(frozen=True)
class CollocationRules:
    """Candidate phrases have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer one containing it accounts for at least ``absorbed_percent`` of its occurrences.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A collocation has at least two words and occurs at least once."
            )


def score_phrases(counts: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score each ``count_phrases`` candidate by its lowest-scoring split, dropping those subsumed by a longer one.

    A phrase occurs ``a`` times among ``n`` words. A split gives two parts that occur ``l`` and ``r`` times, and its
    ``score`` is ``floor(1000 * a * n / (l * r))`` in exact arithmetic. Ties go to the leftmost split.
    """

    def with_frequency(
        df: DataFrame, phrase_column: str, output_column: str
    ) -> DataFrame:
        lookup = counts.selectExpr(
            "lang", f"phrase AS {phrase_column}", f"frequency AS {output_column}"
        )
        return skew_safe_join(df, lookup, ["lang", phrase_column])

    candidates = derive_columns(
        counts.filter("contains(phrase, ' ')"),
        a="frequency",
        words="split(phrase, ' ')",
    )
    splits = derive_columns(
        candidates, k="explode(sequence(1, size(words) - 1))"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "array_join(slice(words, 1, k), ' ') AS head",
        "array_join(slice(words, k + 1, size(words)), ' ') AS rest",
    )
    # Prefixes and suffixes suffice: any subsumed phrase is also subsumed by a candidate one word longer.
    subphrases = splits.selectExpr(
        "lang", "explode(array(head, rest)) AS phrase", "a"
    ).filter("contains(phrase, ' ')")
    superphrase_counts = aggregate_by(subphrases, ["lang", "phrase"], longer="max(a)")

    totals = counts.filter("phrase = ''").selectExpr("lang", "frequency AS n")
    split_counts = skew_safe_join(
        with_frequency(with_frequency(splits, "head", "l"), "rest", "r"),
        totals,
        ["lang"],
    )
    scored = derive_columns(
        split_counts,
        score="(CAST(a AS decimal(38)) * n * 1000) DIV (CAST(l AS decimal(38)) * r)",
    )
    min_score_splits = aggregate_by(
        scored, ["lang", "phrase"], cut="min(struct(score, k, a, l, r, n))"
    )
    with_superphrases = min_score_splits.join(
        superphrase_counts, ["lang", "phrase"], "left"
    )
    collocations = with_superphrases.filter(
        f"longer IS NULL OR 100 * longer < {absorbed_percent} * cut.a"
    )
    return collocations.select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"
    )


def mine_collocations(
    docs: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return all collocations per ``lang``, with the statistics from ``score_phrases``.

    ASCII letters are lower-cased, words are split on spaces and tabs, and phrases never span a line break or any of
    ``.,;:!?``. A null language becomes ``und``, and null or empty texts are ignored. Texts are never truncated,
    and duplicate rows are counted each time. Extra columns are ignored, and empty input gives empty output.
    """
    counts = count_phrases(build_dictionary(docs, rules.max_words - 1), rules.min_count)
    return score_phrases(materialize(counts), rules.absorbed_percent)


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` per language with their ``rank``, by score, then frequency, then phrase byte order."""
    ranked = with_row_number(
        materialize(collocations),
        "rank",
        [desc("score"), desc("a"), "phrase"],
        ["lang"],
    )
    return ranked.filter(f"rank <= {limit}").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )

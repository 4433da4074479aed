"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use internally for columns and lambda variables, for testing name collisions.
CONFLICTING_COLUMNS = "all_words bucket copies doc draw gram i key n_words origin size trusted utf8 value word".split()


def prose(
    seed: int,
    n_words: int,
    syllables: str = "ka lo mi ne su ta ri vo de pa chu len or ist em gra",
) -> str:
    """Generate seeded random text from the given syllables. Short words recur more often than long ones."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(*rows: tuple) -> DataFrame:
    return make_df(DOCUMENTS_SCHEMA, *rows)


def make_numbered_documents(texts: list) -> DataFrame:
    return documents(*enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS])


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by ``sort_cols`` (default: the first column) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or df.columns[:1]])
        .to_pylist()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "it's  spaced\n\n  oddly \n here\tand there    wide 　 end ",
    "ÄÖÜ İstanbul ẞ Σ naïve é 漢字かな 😀😀 \x00\x1c\x85 12 345",
    "<|endoftext|> # * $ % & | < >",
    "x" * 20_000,
    prose(99, 30_000),
]

"""Parsing and metric extraction for raw and stored company fundamentals documents."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.documents import json_number, json_string, with_parsed_json
from tickerloom.sources.responses import INGESTION_ORDER, classify_responses


def parse_company_documents(responses: DataFrame) -> DataFrame:
    """Extract the unmodified ``payload`` and the ``sector`` from each response.

    A null or empty body is treated as an empty document. Any JSON object is accepted, including vendor errors.
    """
    classified = classify_responses(
        derive_columns(responses, body="coalesce(nullif(body, ''), '{}')"), "object"
    )
    return classified.selectExpr(
        "symbol",
        "fetch_date",
        "fetched_at",
        "response_id",
        "0L AS seq",
        "CASE WHEN shape = 'object' THEN body END AS payload",
        f"{json_string('doc', 'General.Sector')} AS sector",
        "CASE WHEN shape != 'object' THEN outcome END AS reason",
        "CASE WHEN shape != 'object' THEN body END AS content",
    )


def extract_debt_ratios(
    documents: DataFrame, json_column: str = "payload"
) -> DataFrame:
    """Replace ``json_column`` with ``der``, the document's debt-to-equity ratio or null."""
    parsed = with_parsed_json(documents, json_column)
    return derive_columns(parsed, der=json_number("doc", "Highlights.DebtEquity")).drop(
        json_column, "doc", "shape"
    )


def extract_quarterly_figures(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest revenue and debt ratio per symbol and period, and whether they were ever restated.

    Reports are the ``Financials.Quarterly`` entries with a valid ``YYYY-MM`` period. The stored document is
    ordered before all raw responses and has no ``response_id``.
    """
    incoming = responses.select("symbol", "body", "fetched_at", "response_id")
    documents = incoming.unionByName(
        stored.selectExpr("symbol", "payload AS body"), allowMissingColumns=True
    )
    entries = with_parsed_json(documents, "body").selectExpr(
        "* EXCEPT (body, doc, shape)",
        "posexplode(try_variant_get(doc, '$.Financials.Quarterly', 'array<variant>')) AS (seq, report)",
    )
    reports = derive_columns(
        entries,
        period=json_string("report", "period"),
        revenue=json_number("report", "revenue"),
        debt_equity=json_number("report", "DebtEquity"),
    ).filter(r"period RLIKE r'^(?!0000)\d{4}-(0[1-9]|1[0-2])\z'")
    period_summaries = aggregate_by(
        reports.drop("report").distinct(),
        ["symbol", "period"],
        latest=f"max_by(struct(revenue, debt_equity, response_id), {INGESTION_ORDER})",
        n_reports="count(*)",
        restated="min(struct(revenue, debt_equity)) != max(struct(revenue, debt_equity))",
    )
    return period_summaries.select(
        "symbol", "period", "latest.*", "n_reports", "restated"
    )

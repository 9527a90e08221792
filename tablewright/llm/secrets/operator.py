"""Row-level secret scanning and redaction, with no shuffles and no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.llm.core.workers import temp_column_name
from tablewright.llm.secrets.features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARACTERS,
    PREFIX_PATTERN,
)
from tablewright.llm.secrets.model import SecretModel

THRESHOLD = 0.5
MASK = "[secret]"


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Scan each document for secrets, adding ``n_candidates`` and ``secrets`` columns.

    ``secrets`` holds the ``start`` (zero-based character offset), ``length`` and ``score`` of each candidate scoring
    at least ``threshold``, but not the secret itself. ``path`` optionally names a column with the document's file
    path or source; nulls count as empty. A quoted credential, a private key block and a JWT are each a single
    candidate. Texts and candidates are never truncated.

    Null or empty text has no candidates, and empty input produces empty output. Each occurrence of a value is scored
    in its own context, and duplicate rows are scored independently. Existing columns with either name are replaced.
    """
    scored_df, candidates_col, gaps_col, scores_col = _with_scored_candidates(
        docs, model, text, path
    )
    segment_lengths = F.transform(
        candidates_col,
        lambda x, i: F.length(F.get(gaps_col, i)) + F.length(_candidate_text(x)),
    )
    values = F.col(candidates_col)["value"]
    candidates = F.arrays_zip(
        *alias_columns(
            value=values,
            end=_prefix_sums(segment_lengths, F.size(candidates_col)),
            score=scores_col,
        )
    )

    def to_span(candidate: Column) -> Column:
        length = F.length(candidate["value"])
        return F.struct(
            *alias_columns(
                start=candidate["end"] - length, length=length, score=candidate["score"]
            )
        )

    secrets = F.transform(
        F.filter(candidates, lambda x: x["score"] >= threshold), to_span
    )
    return scored_df.withColumns(
        {"n_candidates": F.size(candidates_col), "secrets": secrets}
    ).drop(candidates_col, gaps_col, scores_col)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    path: str | None = None,
    threshold: float = THRESHOLD,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects with ``mask``. All rows are kept, and null text stays null."""
    scored_df, candidates_col, gaps_col, scores_col = _with_scored_candidates(
        docs, model, text, path
    )

    def mask_if_secret(candidate: Column, score: Column) -> Column:
        return F.concat(
            candidate["lead"],
            F.when(score >= threshold, mask).otherwise(candidate["value"]),
        )

    segments = F.zip_with(
        gaps_col,
        F.zip_with(candidates_col, scores_col, mask_if_secret),
        lambda gap, x: F.concat_ws("", gap, x),
    )
    redacted = F.when(F.size(candidates_col) > 0, F.array_join(segments, "")).otherwise(
        F.col(text)
    )
    return scored_df.withColumn(text, redacted).drop(
        candidates_col, gaps_col, scores_col
    )


def _candidate_text(candidate: Column) -> Column:
    return F.concat(candidate["lead"], candidate["value"])


def _split_prefix_and_value(match: Column) -> Column:
    prefix = F.regexp_extract(match, PREFIX_PATTERN, 0)
    return F.struct(
        *alias_columns(lead=prefix, value=F.substr(match, F.length(prefix) + 1))
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending one sum at a time would be quadratic on credential dumps."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = (2**exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(size + 1).cast("int")), values, scan_step
    )


def _with_scored_candidates(
    docs: DataFrame, model: SecretModel, text: str, path: str | None
) -> tuple[DataFrame, str, str, str]:
    """Add temporary array columns for the n candidates, the n + 1 text gaps around them and the candidates' scores.

    Return the DataFrame and the three column names.
    """
    candidates_col = temp_column_name()
    gaps_col = temp_column_name()
    scores_col = temp_column_name()
    source_path = F.col(path).cast("string") if path else F.lit("")

    def with_context(candidate: Column, index: Column) -> Column:
        """Attach the surrounding text, including adjacent words that are candidates themselves.

        Whitespace in the prefix is collapsed so that padding cannot push the key name out of the context window.
        """
        prefix = F.regexp_replace(candidate["lead"], r"[ \t]+", " ")
        before = [
            F.get(gaps_col, index - 1),
            _candidate_text(F.get(candidates_col, index - 1)),
            F.get(gaps_col, index),
            prefix,
        ]
        after = [
            F.get(gaps_col, index + 1),
            _candidate_text(F.get(candidates_col, index + 1)),
        ]
        width = F.lit(CONTEXT_CHARACTERS)
        context = alias_columns(
            before=F.right(F.concat_ws("", *before), width),
            after=F.left(F.concat_ws("", *after), width),
        )
        return F.struct(candidate["value"].alias("value"), *context)

    def compute_features(candidate: Column) -> Column:
        return model.features(
            candidate["value"], candidate["before"], candidate["after"], source_path
        )

    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0
    )
    scored_df = (
        docs.withColumn(candidates_col, F.transform(matches, _split_prefix_and_value))
        .withColumn(
            gaps_col,
            F.split(
                F.when(F.size(candidates_col) > 0, F.col(text)).otherwise(""),
                CANDIDATE_PATTERN,
            ),
        )
        .withColumn(
            scores_col,
            F.transform(F.transform(candidates_col, with_context), compute_features),
        )
        .withColumn(
            scores_col,
            F.expr(
                f"transform({scores_col}, features -> {model.score_sql('features')})"
            ),
        )
    )
    return scored_df, candidates_col, gaps_col, scores_col

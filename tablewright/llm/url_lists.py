"""Point-in-time classification of page captures against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.functions.ordering import desc
from tablewright.llm.core.urls import canonicalise_url
from tablewright.llm.core.workers import temp_column_name, with_struct_fields
from tablewright.operators.joins import union_all
from tablewright.operators.windows import SlicedWindow, running_max, running_min
from tablewright.sources.scratch import release_staged, stage, stage_and_measure

# In ascending priority, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into validity intervals for each rule.

    An entry has ``list_name``, ``pattern`` (a domain with an optional path prefix), an ``action`` from ``ACTIONS``,
    ``effective_at`` and a nullable ``expires_at``. It is valid from ``effective_at`` until it expires or is superseded
    by another entry for the same list and pattern. Returns ``list_name``, the normalised ``pattern``, ``action``,
    ``valid_from`` and ``valid_to``, which is exclusive and null for an open-ended interval.

    Entries without a list, host, known action or effective date are ignored, and the rest are deduplicated.
    """
    normalised = entries.select(
        "list_name",
        *alias_columns(
            pattern=F.regexp_replace(
                canonicalise_url(entries.sparkSession, F.col("pattern")), r"^\*?\.", ""
            ),
            valid_from="effective_at",
            strength=F.nullif(
                F.array_position(F.lit(ACTIONS), F.col("action")), F.lit(0)
            ),
        ),
        "action",
        "expires_at",
    )
    top_entry = F.max(
        F.struct("strength", F.isnull("expires_at"), "expires_at", "action")
    ).alias("entry")
    keys = ["list_name", "pattern", "valid_from"]
    changes = stage(
        normalised.dropna(subset=[*keys, "strength"])
        .groupBy(keys)
        .agg(top_entry)
        .select(*keys, "entry.*")
    )
    latest_first = SlicedWindow.fit(
        changes, [desc("valid_from")], ["list_name", "pattern"]
    )
    with_next_change = latest_first.running(
        changes, before=True, next_change=running_min("valid_from")
    )
    intervals = with_next_change.withColumn(
        "valid_to", F.least("next_change", "expires_at")
    )
    valid_intervals = intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    return valid_intervals.select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def classify_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add a ``verdict`` and the ``list_name``, ``pattern`` and ``valid_from`` of the rule that applied.

    A pattern matches its domain, all subdomains and a path prefix of whole segments. Among the ``intervals`` (from
    ``build_validity_intervals``) that match a capture and were valid at ``fetched_at``, precedence goes to the longest
    host, then the longest path, then ``block`` over ``allow``, then the first list name in sort order. The verdict is
    that rule's action, ``unlisted`` if no rule matches, or ``invalid`` if the timestamp or host is missing. URLs and
    patterns are both normalised by ``canonicalise_url``. Duplicate captures are preserved, URLs may be of any length,
    empty input returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    parts = F.split("pattern", "/")
    depth_aggs = {
        "labels": F.max(F.size(F.split(parts[0], r"\."))),
        "segments": F.max(F.size(parts)) - 1,
    }
    rules, max_depth = stage_and_measure(intervals, **depth_aggs)
    key_col, site_col, time_col, rule_col = temp_cols = [
        temp_column_name() for _ in range(4)
    ]
    # Truncate hosts and paths to the maximum rule depth, since anything deeper cannot affect the verdict.
    domain = F.substring_index(
        F.substring_index(key_col, "/", 1), ".", -(max_depth["labels"] or 1)
    )
    truncated_url = F.concat_ws(
        "/", domain, F.slice(F.split(key_col, "/"), 2, max_depth["segments"] or 0)
    )
    keyed = captures.withColumn(
        key_col, canonicalise_url(captures.sparkSession, F.col(url))
    )
    keyed = keyed.withColumn(
        key_col, F.when(F.isnotnull(key_col) & F.isnotnull(fetched_at), truncated_url)
    )
    fetch_time = F.col(fetched_at).cast(rules.schema["valid_from"].dataType)
    lookup_keys = (
        keyed.select(*alias_columns(site=key_col, moment=fetch_time))
        .dropna()
        .distinct()
    )
    effective_rules = _resolve_effective_rules(lookup_keys, rules).toDF(
        site_col, time_col, rule_col
    )
    joined = keyed.join(
        effective_rules,
        (F.col(key_col) == F.col(site_col)) & (fetch_time == F.col(time_col)),
        "left",
    )
    rule = F.col(rule_col)
    verdict = F.when(
        F.isnotnull(key_col), F.coalesce(rule["action"], F.lit("unlisted"))
    ).otherwise("invalid")
    rule_fields = {name: rule[name] for name in ("list_name", "pattern", "valid_from")}
    return with_struct_fields(
        joined, F.struct(*alias_columns(verdict=verdict, **rule_fields))
    ).drop(*temp_cols)


def drop_blocked(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Return the captures whose ``classify_captures`` verdict is not ``block``, with their columns unchanged."""
    wrapped = captures.select(
        *alias_columns(row=F.struct("*"), url=url, fetched_at=fetched_at)
    )
    return (
        classify_captures(wrapped, intervals)
        .filter("verdict != 'block'")
        .select("row.*")
    )


def _explode_url_patterns(lookup_keys: DataFrame) -> DataFrame:
    """Explode each lookup key into one row per combination of host suffix and path prefix."""
    parts = lookup_keys.withColumn("parts", F.split("site", "/")).withColumn(
        "labels", F.split(F.col("parts")[0], r"\.")
    )
    exploded = parts.withColumn(
        "n_labels", F.expr("explode(sequence(1, size(labels)))")
    )
    exploded = exploded.withColumn(
        "n_segments", F.expr("explode(sequence(0, size(parts) - 1))")
    )
    host = F.expr("concat_ws('.', slice(labels, -n_labels, n_labels))")
    path = F.expr("slice(parts, 2, n_segments)")
    return exploded.select(
        "site",
        "moment",
        "n_labels",
        "n_segments",
        F.concat_ws("/", host, path).alias("pattern"),
    )


def _resolve_effective_rules(lookup_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a staged DataFrame of ``site``, ``moment`` and the effective rule for each lookup key that has one.

    This is an as-of join: lookups and intervals are unioned into one timeline per list and pattern, and each lookup
    takes the most recently started interval. The cost scales with the sum of the input sizes rather than their
    product, and large timelines are split into slices to handle skew.
    """
    probes = _explode_url_patterns(lookup_keys).join(
        rules.select("pattern", "list_name").distinct(), "pattern"
    )
    interval = F.struct("valid_from", "valid_to", "action")
    interval_starts = rules.select(
        "pattern", "list_name", *alias_columns(moment="valid_from", interval=interval)
    )
    timeline = stage(union_all([interval_starts, probes]))
    # Interval starts have a null site, so they sort before lookups with the same timestamp.
    window = SlicedWindow.fit(timeline, ["moment", "site"], ["pattern", "list_name"])
    matched = window.running(timeline, latest=running_max("interval")).select(
        "*", "latest.*"
    )
    active = matched.filter(
        "site IS NOT NULL AND action IS NOT NULL AND (valid_to IS NULL OR moment < valid_to)"
    )
    precedence = alias_columns(
        host=-F.col("n_labels"),
        path=-F.col("n_segments"),
        allows=F.col("action") != "block",
    )
    rule = F.struct(*precedence, "list_name", "pattern", "action", "valid_from")
    effective_rules = stage(
        active.groupBy("site", "moment").agg(F.min(rule).alias("rule"))
    )
    release_staged(timeline, rules)
    return effective_rules

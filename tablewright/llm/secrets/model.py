"""A random forest classifier, trained with Spark ML and evaluated as nested SQL CASE expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.core.sampling import bounded_sample
from tablewright.llm.secrets.features import DICTIONARY, extract_features
from tablewright.sources import files
from tablewright.sources.scratch import release_staged, stage_and_measure

FINDING_COLUMNS = ("value", "before", "after", "path")
MAX_FINDINGS = 50_000


class SplitNode(NamedTuple):
    """A decision tree split. Values <= ``threshold`` follow the ``low`` branch. Leaves are predictions, 0 or 1."""

    feature: str
    threshold: float
    low: SplitNode | int
    high: SplitNode | int


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier made up of decision trees and the dictionary used for feature extraction."""

    trees: Sequence[SplitNode | int]
    dictionary: Sequence[str] = DICTIONARY

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        num_trees: int = 21,
        max_depth: int = 9,
        max_findings: int = MAX_FINDINGS,
    ) -> SecretModel:
        """Train on findings with a ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret`` label.

        At most ``max_findings`` rows are sampled by hash, so the same findings always produce the same model. Rows
        with a null label or value are ignored. Raises ``ValueError`` unless both classes are present.
        """
        labelled_df = findings.select(
            *FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
        )
        sample_df = bounded_sample(
            labelled_df.dropna(subset=["value", "label"]),
            max_findings,
            *labelled_df.columns,
        )
        features_df = sample_df.select(
            "label",
            extract_features(*map(F.col, FINDING_COLUMNS), dictionary).alias("it"),
        )
        train_df, label_range = stage_and_measure(
            features_df.select("label", "it.*"), low=F.min("label"), high=F.max("label")
        )
        if (label_range["low"], label_range["high"]) != (0, 1):
            raise ValueError("Training needs both true and false findings")
        feature_names = train_df.columns[1:]
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        forest = classifier.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                train_df
            )
        )
        release_staged(train_df)
        return cls(
            [
                _parse_tree(iter(tree.toDebugString.splitlines()[1:]), feature_names)
                for tree in forest.trees
            ],
            dictionary,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretModel:
        """Load a model written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        return cls(
            [_tree_from_lists(tree) for tree in payload["trees"]],
            tuple(payload["dictionary"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and dictionary to a new JSON file. No training findings are stored."""
        files.create_text(
            spark,
            path,
            json.dumps({"trees": self.trees, "dictionary": self.dictionary}),
        )

    def features(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Extract a candidate's features using this model's dictionary."""
        return extract_features(value, before, after, path, self.dictionary)

    def score_sql(self, features_col: str) -> str:
        """Return SQL for the fraction of trees that classify the ``features_col`` struct as a secret."""
        votes = ", ".join(_tree_to_sql(tree, features_col) for tree in self.trees)
        return f"aggregate(array({votes}), 0, (votes, vote) -> votes + vote) / {len(self.trees)}"

    def score_findings(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` to rows with ``value``, ``before``, ``after`` and ``path``, e.g. from another scanner."""
        features_df = findings.withColumn(
            "score", self.features(*map(F.col, FINDING_COLUMNS))
        )
        return features_df.withColumn("score", F.expr(self.score_sql("score")))


def _parse_tree(lines: Iterator[str], feature_names: Sequence[str]) -> SplitNode | int:
    """Parse a tree from Spark ML's debug string: an "If" line, the low branch, an "Else" line, the high branch."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return int(float(line.removeprefix("Predict:")))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    low = _parse_tree(lines, feature_names)
    next(lines)
    return SplitNode(
        feature_names[int(feature_index)],
        float(threshold),
        low,
        _parse_tree(lines, feature_names),
    )


def _tree_from_lists(node: list | int) -> SplitNode | int:
    if isinstance(node, int):
        return node
    feature, threshold, low, high = node
    if not feature.isidentifier():
        raise ValueError(f"{feature!r} is not the name of a feature")
    return SplitNode(
        feature, float(threshold), _tree_from_lists(low), _tree_from_lists(high)
    )


def _tree_to_sql(node: SplitNode | int, features_col: str) -> str:
    if not isinstance(node, SplitNode):
        return str(node)
    low = _tree_to_sql(node.low, features_col)
    high = _tree_to_sql(node.high, features_col)
    return f"CASE WHEN {features_col}.{node.feature} <= {node.threshold!r}D THEN {low} ELSE {high} END"

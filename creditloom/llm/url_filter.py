"""URL filtering with allow/block rules, falling back to logistic regression on hashed character n-grams.

Parsing, rules, features and scores are all column expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.frames import bounded_sample
from creditloom.ml.vectors import require_convergence
from creditloom.sources.scratch import materialize

NGRAM_SIZES = (3, 4, 5)
MAX_ITERATIONS = 1_000
# Captures the host and the path after the first "://".
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Keywords that indicate gambling, adult, drug-selling, advertising, spam and piracy sites.
BLOCKLIST_KEYWORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("malware", "phishing", "scam", "spam"),
    *("keygen", "torrent", "warez"),
)


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and all its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression for URL blocking: an intercept and one weight per hash bucket of host and path n-grams."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        max_rows: int = 10_000,
        n_features: int = 1 << 15,
        reg_param: float = 1e-3,
    ) -> UrlModel:
        """Fit the model on up to ``max_rows`` rows of ``url`` and ``is_blocked``, dropping rows with nulls.

        If the sample has only one class, the model always predicts it. If the sample is empty, it allows every URL.
        """
        sample = materialize(
            bounded_sample(df.select("url", "is_blocked").dropna(), max_rows), "urls"
        )
        labels = {
            row.is_blocked for row in sample.select("is_blocked").distinct().collect()
        }
        if len(labels) < 2:
            return cls((0.0,), 20.0 if True in labels else -20.0)
        ngrams = _hash_ngrams(*parse_host_and_path(F.col("url")))
        train = sample.select(
            ngrams.alias("grams"), F.col("is_blocked").cast("double").alias("label")
        )
        vectors = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
        ).transform(train)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4, maxIter=MAX_ITERATIONS
        )
        model = estimator.fit(vectors)
        require_convergence(
            "the URL model", model.summary.totalIterations, MAX_ITERATIONS
        )
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        # Catalyst folds this into one constant, whereas a list would need one literal per weight.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Matches the bucket index that HashingTF assigns to a long.
        buckets = F.transform(
            _hash_ngrams(host, path),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
        )
        weight_sum = F.aggregate(
            F.array_distinct(buckets),
            F.lit(0.0),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-self.intercept - weight_sum))


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), url_column: str = "url"
) -> DataFrame:
    """Classify each row's URL in a single pass, without a shuffle.

    All rows and columns are returned, with the following columns added or overwritten:

    - ``host`` and ``path``: as returned by :func:`parse_host_and_path`;
    - ``rule``: the host and path of the longest matching rule, or null. Ties go to the first rule listed;
    - ``block_probability``: the model's predicted probability;
    - ``verdict``: the matching rule's verdict, if any; otherwise ``block`` if the probability exceeds 0.5, or ``allow``.

    A URL that is null or has no ``://`` is classified with an empty host and path. URLs are never truncated.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    parsed = df.withColumns(
        dict(zip(("host", "path"), parse_host_and_path(F.col(url_column))))
    )
    scored = parsed.withColumns(
        {
            "rule": best_match["name"],
            "block_probability": model.block_probability(host, path),
        }
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.withColumn(
        "verdict", F.coalesce(best_match["verdict"], model_verdict)
    )


def label_by_keywords(
    df: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS, url_column: str = "url"
) -> DataFrame:
    """Build weak labels for an unlabelled crawl: ``is_blocked`` is true if the host or path contains a keyword.

    A model trained on these labels also generalizes to keywords embedded in longer strings and to co-occurring terms.
    """
    pattern = f"(?i)(?<![a-z])({'|'.join(map(re.escape, keywords)) or '(?!)'})(?![a-z])"
    return df.select(
        F.col(url_column).alias("url"),
        F.concat(*parse_host_and_path(F.col(url_column)))
        .rlike(pattern)
        .alias("is_blocked"),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``. The path ends at ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _hash_ngrams(host: Column, path: Column) -> Column:
    def hash_field(field: str, text: Column, size: int) -> Column:
        # A lookahead finds overlapping n-grams in one scan, whereas substring calls would rescan for each n-gram.
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("."), text, F.lit(".")), F.lit(f"(?s)(?=(.{{{size}}}))"), 1
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(field), ngram))

    return F.concat(
        *(
            hash_field(*field, size)
            for field in (("host", host), ("path", path))
            for size in NGRAM_SIZES
        )
    )

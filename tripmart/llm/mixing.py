"""Sample a corpus to match target token shares across several margins at once.

One pass counts the tokens in each cell, such as (source, language, topic). Iterative proportional
fitting then finds a factor for each category of each margin. A document's sampling probability is
the product of its categories' factors, capped at 1 because sampling is without replacement.

Margins may have any cardinality. Small cell tables are fitted on the driver, and large ones with
the same algorithm in Spark. Small factor sets are looked up in a map literal, and large ones are
joined to the documents.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import collection_literal, unique_column_name, text_or_empty
from tripmart.operators.frames import cut_lineage

# Catch-all category for nulls and for margin values without an explicit weight.
OTHER = "(other)"

# Maximum number of cells to collect to the driver, and of factors to broadcast.
_LOCAL_ROWS = 200_000
# Map literal lookups are linear scans, so a join is faster above this many factors.
_MAX_LITERAL_FACTORS = 500

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6
# Keeps factors finite when the margins' targets conflict.
_FACTOR_LIMIT = 1e30

_Cells = Sequence[tuple[tuple[str, ...], int]]


@dataclass(frozen=True)
class Margin:
    """A dimension for stratifying the corpus, with a target share for each category.

    If `weights` is set, shares are proportional to it. Unlisted values share the weight of `OTHER`,
    which defaults to zero. Otherwise, shares are proportional to each category's token count raised
    to `exponent`: 1 preserves the distribution and 0 makes it uniform. Each value is then its own
    category, unless `named_values` is set to keep only the N largest and pool the rest.
    """

    value: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    named_values: int | None = None


@dataclass(frozen=True)
class Mixture:
    """Fitted factors and the maximum deviation from a target, as a fraction of the token budget.

    Each margin's factors are a mapping, or a DataFrame of `part` and `factor` if fitted in Spark.
    """

    margins: Sequence[Margin]
    factors: Sequence[Mapping[str, float] | DataFrame]
    worst_miss: float

    def probability(self) -> Column:
        """Return the sampling probability. For high-cardinality margins, `annotate` is faster."""
        return _chance(list(map(_lookup_factor, self.margins, self.factors)))

    def annotate(
        self, docs: DataFrame, seed: int = 0, lot: Column | None = None
    ) -> DataFrame:
        """Add each document's sampling `probability` and a `kept` flag marking sampled rows.

        For rows that no longer have their text, pass a precomputed `uniform_draw` as `lot`.
        """
        joined, probability = self._with_factors(docs)
        with_probability = joined.withColumn("probability", probability)
        lot = uniform_draw(seed) if lot is None else lot
        annotated = with_probability.withColumn("kept", lot < F.col("probability"))
        return annotated.drop(*joined.columns[len(docs.columns) :])

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled documents.

        Sampling hashes the ID and text, so retries give the same sample and duplicate rows are kept
        or dropped together. Null text counts as zero tokens but is sampled at its cell's rate.
        """
        joined, probability = self._with_factors(docs)
        return joined.filter(uniform_draw(seed) < probability).drop(
            *joined.columns[len(docs.columns) :]
        )

    def _with_factors(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        """Return the documents with temporary factor columns, and the probability expression."""
        factors = []
        for margin, margin_factors in zip(self.margins, self.factors, strict=True):
            if isinstance(margin_factors, DataFrame):
                lookup = _broadcast_if_small(margin_factors)
            elif len(margin_factors) > _MAX_LITERAL_FACTORS:
                entries = F.explode(
                    collection_literal(margin_factors, "map<string,double>")
                )
                lookup = F.broadcast(
                    docs.sparkSession.range(1, numPartitions=1).select(entries)
                )
            else:
                factors.append(_lookup_factor(margin, margin_factors))
                continue
            category_col = unique_column_name(docs, "part")
            factor_col = unique_column_name(docs, "factor")
            join_condition = margin.value.cast("string") == F.col(category_col)
            docs = docs.join(
                lookup.toDF(category_col, factor_col), join_condition, "left"
            )
            factors.append(
                F.coalesce(factor_col, F.lit(_default_factor(margin, margin_factors)))
            )
        return docs, _chance(factors)


def word_count() -> Column:
    """Count whitespace-separated words, the default measure of tokens."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def uniform_draw(seed: int = 0) -> Column:
    """Hash a document uniformly to [0, 1). It is sampled if the value is below its probability."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    token_count: Column | None = None,
) -> Mixture:
    """Fit a mixture that samples `token_share` of the corpus's tokens at the margins' target shares.

    A category too small for its target is included in full, and the others cover the shortfall.
    Conflicting margins leave a residual error in `worst_miss`, with the last margin fitted best.
    Categories without tokens get a factor of 1, as does everything in an empty corpus.
    """
    if not 0 < token_share <= 1 or not margins:
        raise ValueError(
            "A mixture needs a margin, and a token share above 0 and at most 1"
        )
    cells = _aggregate_cells(
        docs, margins, word_count() if token_count is None else token_count
    )
    num_cells, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = token_share * (total or 0)
    if num_cells <= _LOCAL_ROWS:
        factors, max_error = _fit_in_memory(cells, margins, budget)
    else:
        factors, max_error = _fit_in_spark(cells, margins, budget, total)
    return Mixture(margins, factors, max_error / budget if budget else 0.0)


def _chance(factors: Sequence[Column]) -> Column:
    return F.least(reduce(operator.mul, factors), F.lit(1.0))


def _lookup_factor(
    margin: Margin, margin_factors: Mapping[str, float] | DataFrame
) -> Column:
    value = margin.value.cast("string")
    if isinstance(margin_factors, DataFrame):
        # Avoid column name collisions so that the margin's value resolves against the document.
        lookup = margin_factors.toDF("_mixture_part", "_mixture_factor")
        matching = lookup.filter(F.col("_mixture_part") == value.outer())
        factor = matching.select(F.max("_mixture_factor")).scalar()
    else:
        factor = F.try_element_at(
            collection_literal(margin_factors, "map<string,double>"), value
        )
    return F.coalesce(factor, F.lit(_default_factor(margin, margin_factors)))


def _default_factor(
    margin: Margin, margin_factors: Mapping[str, float] | DataFrame
) -> float:
    """Return the fallback factor for nulls and values without a fitted factor."""
    if isinstance(margin_factors, DataFrame):
        margin_factors = dict(margin_factors.filter(F.col("part") == OTHER).collect())
    return margin_factors.get(
        OTHER, float(margin.weights is None or OTHER in margin.weights)
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= _LOCAL_ROWS else df


def _aggregate_cells(
    docs: DataFrame, margins: Sequence[Margin], token_count: Column
) -> DataFrame:
    """Sum `tokens` for each combination of categories, with one category column per margin."""
    names = [f"margin_{i}" for i in range(len(margins))]
    values = [margin.value.cast("string") for margin in margins]
    doc_tokens = docs.select(*values, F.coalesce(token_count, F.lit(0))).toDF(
        *names, "tokens"
    )
    raw_cells = cut_lineage(
        doc_tokens.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    )
    categories = [
        _part(F.col(name), _explicit_categories(raw_cells, name, margin)).alias(name)
        for name, margin in zip(names, margins, strict=True)
    ]
    return cut_lineage(
        raw_cells.groupBy(*categories).agg(F.sum("tokens").alias("tokens"))
    )


def _explicit_categories(
    cells: DataFrame, name: str, margin: Margin
) -> Collection[str] | None:
    """Return the values to keep as separate categories, or None to keep all of them."""
    if margin.weights is not None:
        return margin.weights.keys()
    if margin.named_values is None:
        return None
    totals = (
        cells.dropna(subset=name).groupBy(name).agg(F.sum("tokens").alias("tokens"))
    )
    return [
        row[name]
        for row in totals.orderBy(F.desc("tokens"), name).take(margin.named_values)
    ]


def _part(value: Column, named: Collection[str] | None) -> Column:
    if named is None:
        return F.coalesce(value, F.lit(OTHER))
    is_explicit = F.array_contains(
        collection_literal(list(named), "array<string>"), value
    )
    return F.when(is_explicit, value).otherwise(OTHER)


def _fit_in_memory(
    table: DataFrame, margins: Sequence[Margin], budget: float
) -> tuple[list[dict[str, float]], float]:
    cells = sorted((tuple(cell[:-1]), cell[-1]) for cell in table.collect())
    targets = [
        _compute_targets(margin, _marginal_totals(cells, i), budget)
        for i, margin in enumerate(margins)
    ]
    factors, max_error = _rake(cells, targets)
    for margin, margin_factors in zip(margins, factors, strict=True):
        margin_factors[OTHER] = _default_factor(margin, margin_factors)
    return factors, max_error


def _marginal_totals(
    cells: _Cells, at: int, rates: Sequence[float] | None = None
) -> dict[str, float]:
    totals: dict[str, float] = defaultdict(float)
    for (categories, count), rate in zip(
        cells, rates or [1.0] * len(cells), strict=True
    ):
        totals[categories[at]] += count * min(rate, 1.0)
    return totals


def _compute_targets(
    margin: Margin, available: Mapping[str, float], budget: float
) -> dict[str, float]:
    """Allocate the token budget by weight, capping each category at its available tokens."""
    if margin.weights is None:
        weights = {
            category: count**margin.exponent for category, count in available.items()
        }
    else:
        weights = {
            category: margin.weights.get(category, 0.0) for category in available
        }
    targets = dict.fromkeys(available, 0.0)
    eligible = [category for category in available if weights[category] > 0]
    remaining_weight = math.fsum(weights[category] for category in eligible)
    for category in sorted(
        eligible, key=lambda category: available[category] / weights[category]
    ):
        allocation = (
            budget * weights[category] / max(remaining_weight, weights[category])
        )
        targets[category] = min(available[category], allocation)
        budget -= targets[category]
        remaining_weight -= weights[category]
    return targets


def _rake(
    cells: _Cells, targets: Sequence[Mapping[str, float]]
) -> tuple[list[dict[str, float]], float]:
    """Scale each margin to its targets in turn, until convergence or the iteration limit."""
    factors = [dict.fromkeys(margin_targets, 1.0) for margin_targets in targets]
    scale = max(sum(count for _, count in cells), 1)
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for i, margin_targets in enumerate(targets):
            rates = [
                math.prod(map(dict.get, factors, categories)) for categories, _ in cells
            ]
            for category, expected in _marginal_totals(cells, i, rates).items():
                max_error = max(max_error, abs(expected - margin_targets[category]))
                if expected > 0:
                    scaled_factor = (
                        factors[i][category] * margin_targets[category] / expected
                    )
                    factors[i][category] = min(scaled_factor, _FACTOR_LIMIT)
        if max_error <= _TOLERANCE * scale:
            break
    return factors, max_error


def _fit_in_spark(
    cells: DataFrame, margins: Sequence[Margin], budget: float, total: float
) -> tuple[list[DataFrame], float]:
    """Run the `_rake` algorithm in Spark, with one table per margin and one row per category."""
    names = cells.columns[:-1]
    tables = [
        cut_lineage(
            _build_target_table(cells, name, margin, budget).withColumn(
                "factor", F.lit(1.0)
            )
        )
        for name, margin in zip(names, margins, strict=True)
    ]
    broadcast_flags = [table.count() <= _LOCAL_ROWS for table in tables]
    rate = _chance([F.col(f"{name}_factor") for name in names])
    factor = F.col("factor")
    target = F.col("target")
    expected = F.col("expected")
    scaled_factor = F.when(
        expected > 0, F.least(factor * target / expected, F.lit(_FACTOR_LIMIT))
    )
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for i, name in enumerate(names):
            joined = cells
            for key, table, should_broadcast in zip(
                names, tables, broadcast_flags, strict=True
            ):
                lookup = table.select("part", "target", "factor")
                lookup = lookup.toDF(key, f"{key}_target", f"{key}_factor")
                joined = joined.join(
                    F.broadcast(lookup) if should_broadcast else lookup, key
                )
            marginals = joined.groupBy(F.col(name).alias("part")).agg(
                F.max(f"{name}_target").alias("target"),
                F.max(f"{name}_factor").alias("factor"),
                F.sum(F.col("tokens") * rate).alias("expected"),
            )
            tables[i] = cut_lineage(
                marginals.withColumn("factor", F.coalesce(scaled_factor, factor))
            )
            margin_error = tables[i].agg(F.max(F.abs(expected - target))).first()[0]
            max_error = max(max_error, margin_error)
        if max_error <= _TOLERANCE * max(total, 1):
            break
    return [table.select("part", "factor") for table in tables], max_error


def _build_target_table(
    cells: DataFrame, name: str, margin: Margin, budget: float
) -> DataFrame:
    """Compute the same `target` per `part` as `_compute_targets`, without sorting the categories.

    The tokens per unit of weight are increased until no further category reaches its cap.
    """
    available = F.col("available")
    weight = F.col("weight")
    if margin.weights is None:
        raw_weight = F.pow(available, float(margin.exponent))
    else:
        raw_weight = F.try_element_at(
            collection_literal(dict(margin.weights), "map<string,double>"),
            F.col("part"),
        )
    categories = cells.groupBy(F.col(name).alias("part")).agg(
        F.sum("tokens").alias("available")
    )
    is_eligible = (available > 0) & (raw_weight > 0)
    categories = cut_lineage(
        categories.withColumn("weight", F.when(is_eligible, raw_weight).otherwise(0.0))
    )
    tokens_per_weight = 0.0
    while True:
        is_capped = available <= weight * tokens_per_weight
        capped_tokens, remaining_weight = categories.agg(
            F.sum(F.when(is_capped, available).otherwise(0)),
            F.sum(F.when(is_capped, 0.0).otherwise(weight)),
        ).first()
        if (
            not remaining_weight
            or (budget - capped_tokens) / remaining_weight <= tokens_per_weight
        ):
            return categories.select(
                "part", F.least(available, weight * tokens_per_weight).alias("target")
            )
        tokens_per_weight = (budget - capped_tokens) / remaining_weight

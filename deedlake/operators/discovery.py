"""Infer validation rules for a table of string columns, with no prior knowledge of their contents.

The first pass profiles every column with sketches to generate candidate rules. The second evaluates each candidate
on every row. Only rules that meet the minimum support are returned, along with their exact violation counts.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    get,
    lit,
    map_from_entries,
    nullif,
    nullifzero,
    percentile_approx,
    posexplode,
    regexp_extract,
    try_divide,
)

from deedlake.functions.logic import quoted, sql_text
from deedlake.functions.numbers import finite_or_null
from deedlake.functions.parsing import as_double
from deedlake.functions.text import mask
from deedlake.operators.phases import add_optimizer_barrier
from deedlake.operators.profiling import unpivot_columns
from deedlake.sources.tables import create_local_dataframe

# Minimum fraction of numeric values for a column to be a measure, and of zeros for 0 to be a missing-value sentinel.
_MIN_NUMERIC_RATIO = 0.9
_SENTINEL_RATIO = 0.05
_PERCENTILES = [percent / 100 for percent in range(1, 100)]
_PLAIN_NUMBER_PATTERN = re.compile(r"-?[0-9]{1,15}(?:\.[0-9]+)?")
# Matches strings that start with a year-month-day date.
_DATE_PATTERN = (
    r"^([12][0-9]{3})[-/]?(?:0[1-9]|1[0-2])[-/]?(?:0[1-9]|[12][0-9]|3[01])(?![0-9])"
)

_RULES_PER_PHASE = 40


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum row fractions for accepting a rule (`support`), a format (`form`) and a categorical value (`code`)."""

    support: float
    form: float
    code: float


@dataclass(frozen=True)
class Candidate:
    """A candidate rule. `condition` is a SQL template with `{0}`, `{1}`, ... for columns and `{texts}` for literals.

    For numeric rules, `numbers` holds the SQL expression that parses each column.
    """

    kind: str
    columns: tuple[str, ...]
    condition: str
    texts: Sequence[str] = ()
    numbers: Sequence[str] = ()

    @classmethod
    def on_measures(
        cls, kind: str, measures: Sequence["Measure"], condition: str
    ) -> "Candidate":
        """Create a numeric rule over the given measures."""
        return cls(
            kind,
            tuple(m.name for m in measures),
            condition,
            numbers=[m.sql for m in measures],
        )

    def sql(self, resolve_expr: Callable[[str], str] = str) -> str:
        """Render the rule as a Spark SQL predicate that is null where the rule does not apply."""
        operands = (
            map(resolve_expr, self.numbers)
            if self.numbers
            else map(quoted, self.columns)
        )
        return self.condition.format(
            *operands, texts=", ".join(map(sql_text, self.texts))
        )


@dataclass(frozen=True)
class Measure:
    """A numeric column or the year of a date column, with percentiles of its non-zero values and its zero fraction."""

    name: str
    percentiles: np.ndarray
    zero_share: float
    is_date: bool

    @property
    def sql(self) -> str:
        """The SQL expression for the column's numeric value, which is null if parsing fails."""
        expr = (
            f"regexp_extract({quoted(self.name)}, {sql_text(_DATE_PATTERN)})"
            if self.is_date
            else quoted(self.name)
        )
        return f"try_cast({expr} AS DOUBLE)"

    @property
    def holds_years(self) -> bool:
        """Whether the values could be calendar years."""
        return 1000 <= self.percentiles[0] and self.percentiles[-1] < 3000

    @property
    def mean(self) -> float:
        """The approximate trimmed mean."""
        return float(self.percentiles.mean() * (1 - self.zero_share))

    def unless_none(self, placeholder: str) -> str:
        """Return a predicate prefix that exempts 0 if it is a missing-value sentinel, otherwise an empty string."""
        return f"{placeholder} = 0 OR " if self.zero_share >= _SENTINEL_RATIO else ""


def discover_rules(
    df: DataFrame,
    min_support: float = 0.97,
    min_format_ratio: float = 0.01,
    min_category_ratio: float = 0.003,
) -> DataFrame:
    """Return the rules that hold on at least `min_support` of the rows they apply to.

    Rule kinds are `required`, `format`, `allowed_values`, `range`, `order` and `sum`. `rule` is a SQL predicate
    that can be passed to `where` or added to a rule dictionary. A format is considered valid if it covers at least
    `min_format_ratio` of a column's values, and a value is a category if it covers at least `min_category_ratio`.
    """
    thresholds = SupportThresholds(min_support, min_format_ratio, min_category_ratio)
    candidates = list(
        _generate_candidates(_profile_columns(df, thresholds), thresholds)
    )
    report_df = _evaluate_candidates(df, candidates).withColumn(
        "support", 1 - try_divide("n_violations", "n_checked")
    )
    return report_df.where(col("support") >= min_support)


def _profile_columns(df: DataFrame, thresholds: SupportThresholds) -> list[Row]:
    """Collect one bounded-size profile row per non-empty column, in schema order."""
    value, number = col("value"), col("number")
    values_df = unpivot_columns(df).where(value != "")
    year = nullif(regexp_extract(value, _DATE_PATTERN, 1), lit("")).cast("double")
    values_df = add_optimizer_barrier(
        values_df.withColumns(
            {"number": as_double(value), "year": year, "shape": mask(value)}
        )
    )

    def approx_frequent_items(col_name: str, min_ratio: float) -> Column:
        """Build a top-k sketch sized for all values with frequency at least `min_ratio`, accurate to a tenth of it."""
        k = math.ceil(1 / min_ratio)
        return map_from_entries(
            call_function("approx_top_k", col_name, lit(k), lit(32 * k))
        )

    profiles_df = (
        values_df.withColumn("number", finite_or_null(number))
        .groupBy("place")
        .agg(
            F.count("*").alias("n_values"),
            approx_frequent_items("value", thresholds.code).alias("codes"),
            # Use a lower threshold: one format covers masks of many lengths, each rarer than the format itself.
            approx_frequent_items("shape", thresholds.form / 10).alias("shapes"),
            F.count("year").alias("n_dates"),
            percentile_approx("year", _PERCENTILES, 1000).alias("years"),
            F.count(number).alias("n_numbers"),
            count_if(number == 0).alias("n_zeros"),
            count_if(value.startswith("0") & col("shape").startswith("99")).alias(
                "n_zero_padded"
            ),
            percentile_approx(nullifzero(number), _PERCENTILES, 1000).alias(
                "percentiles"
            ),
        )
    )
    named_df = profiles_df.withColumn("name", get(lit(df.columns), col("place")))
    return sorted(named_df.collect(), key=lambda profile: profile.place)


def _evaluate_candidates(df: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    numeric_exprs = dict.fromkeys(sql for rule in candidates for sql in rule.numbers)
    aliases = {sql: f"_number_{i}" for i, sql in enumerate(numeric_exprs)}
    parsed_df = df.withColumns({name: F.expr(sql) for sql, name in aliases.items()})
    outcomes_df = count_violations(
        parsed_df, [rule.sql(aliases.get) for rule in candidates]
    )
    rules = [
        (i, rule.kind, ",".join(rule.columns), rule.sql())
        for i, rule in enumerate(candidates)
    ]
    rules_df = create_local_dataframe(
        df.sparkSession, rules, "place int, kind string, columns string, rule string"
    )
    results_df = rules_df.join(
        outcomes_df.select(posexplode("outcomes").alias("place", "outcome")), "place"
    )
    return results_df.select("kind", "columns", "rule", "outcome.*")


def count_violations(df: DataFrame, conditions: Sequence[str], *keys: str) -> DataFrame:
    """Return `outcomes` per group: `n_checked` (non-null) and `n_violations` (false) counts for each SQL condition."""
    rule_exprs = [
        (f"_rule_{i}", F.expr(condition)) for i, condition in enumerate(conditions)
    ]
    for start in range(0, len(rule_exprs), _RULES_PER_PHASE):
        df = add_optimizer_barrier(df).withColumns(
            dict(rule_exprs[start : start + _RULES_PER_PHASE])
        )
    counts = F.expr(
        f"array({', '.join(f'struct(count({name}), count_if(NOT {name}))' for name, _ in rule_exprs)})"
    )
    outcomes = counts.cast("array<struct<n_checked: bigint, n_violations: bigint>>")
    return df.groupBy(*keys).agg(outcomes.alias("outcomes"))


def _generate_candidates(
    profiles: Sequence[Row], thresholds: SupportThresholds
) -> Iterator[Candidate]:
    measures, comparable = [], []
    for profile in profiles:
        name, total = profile.name, profile.n_values
        yield Candidate("required", (name,), "coalesce({0}, '') <> ''")
        if formats := _select_frequent_items(
            _count_format_patterns(profile.shapes, total),
            total,
            thresholds.form,
            thresholds.support,
        ):
            yield Candidate(
                "format",
                (name,),
                "nullif({0}, '') RLIKE {texts}",
                [rf"\A(?:{'|'.join(formats)})\z"],
            )
        categories = _select_frequent_items(
            profile.codes, total, thresholds.code, thresholds.support
        )
        measure = _infer_measure(profile, thresholds)
        scale = (
            _infer_ordinal_scale(categories, profile.codes)
            if measure and not measure.is_date
            else []
        )
        # An allowlist would wrongly reject the rare levels of an ordinal scale, or any future date.
        if (
            categories
            and len(scale) <= len(categories)
            and not (measure and measure.is_date)
        ):
            yield Candidate(
                "allowed_values", (name,), "nullif({0}, '') IN ({texts})", categories
            )
        if scale:
            yield Candidate.on_measures(
                "range",
                [measure],
                f"{{0}} BETWEEN {scale[0]:.12g} AND {scale[-1]:.12g}",
            )
        elif measure and not categories and not measure.is_date:
            yield _build_range_rule(measure)
        if measure:
            measures.append(measure)
        # Scores and small counts have their own units, so any ordering against other columns is coincidental.
        if measure and (measure.holds_years or not categories):
            comparable.append(measure)
    yield from _generate_order_rules(comparable, thresholds.support)
    yield from _sums(measures)


def _infer_measure(profile: Row, thresholds: SupportThresholds) -> Measure | None:
    total = profile.n_values
    if profile.n_dates >= _MIN_NUMERIC_RATIO * total:
        return Measure(profile.name, np.array(profile.years), 0.0, is_date=True)
    # Zero-padded numbers are identifiers, so range and sum rules do not apply.
    is_identifier = profile.n_zero_padded >= thresholds.form * total
    if (
        profile.percentiles
        and profile.n_numbers >= _MIN_NUMERIC_RATIO * total
        and not is_identifier
    ):
        return Measure(
            profile.name,
            np.array(profile.percentiles),
            profile.n_zeros / profile.n_numbers,
            is_date=False,
        )
    return None


def _infer_ordinal_scale(
    categories: Iterable[str], observed: Iterable[str]
) -> list[float]:
    """Infer ordinal levels from three or more numeric categories, plus the rarer values that extend the sequence."""
    frequent, numbers = (
        sorted({float(text) for text in texts if _PLAIN_NUMBER_PATTERN.fullmatch(text)})
        for texts in (categories, observed)
    )
    if len(frequent) < 3:
        return []
    gap_indices = np.flatnonzero(np.diff(numbers) > 2 * np.diff(frequent).max()) + 1
    runs = [
        run
        for run in np.split(numbers, gap_indices)
        if run[-1] >= frequent[0] and run[0] <= frequent[-1]
    ]
    # Zero and negative numbers are common sentinels for "unknown", so they do not extend a positive scale.
    return [
        level
        for level in np.concatenate(runs).tolist()
        if level > 0 or level >= frequent[0] or frequent[0] < 0
    ]


def _select_frequent_items(
    counts: Mapping[str, int], total: int, min_ratio: float, min_support: float
) -> list[str]:
    """Return the frequent items if their combined frequency meets `min_support`. Items seen once are excluded."""
    frequent = {
        item: count
        for item, count in counts.items()
        if count >= max(min_ratio * total, 2)
    }
    return sorted(frequent) if sum(frequent.values()) >= min_support * total else []


def _count_format_patterns(
    mask_counts: Mapping[str, int], total: int
) -> dict[str, int]:
    """Count rows per regex pattern, using exact run lengths if one mask dominates and variable lengths otherwise."""
    has_fixed_width = max(mask_counts.values(), default=0) >= 0.98 * total
    char_classes = {"9": "[0-9]", "A": "[A-Za-z]"}

    def to_regex(run: re.Match) -> str:
        quantifier = f"{{{len(run[0])}}}" if has_fixed_width else "+"
        return (
            char_classes[run[0][0]] + quantifier
            if run[0][0] in char_classes
            else re.escape(run[0])
        )

    pattern_counts: Counter[str] = Counter()
    for value_mask, count in mask_counts.items():
        pattern_counts[re.sub(r"(?s)9+|A+|.", to_regex, value_mask)] += count
    return pattern_counts


def _build_range_rule(measure: Measure) -> Candidate:
    """Build a range rule from the 1st and 99th percentiles, with a margin on each side."""
    low, median, high = np.quantile(measure.percentiles, [0, 0.5, 1])
    if low > 0:
        low = low * math.sqrt(low / median)
        high = high * math.sqrt(high / median)
    else:
        low = low - (median - low) / 2
        high = high + (high - median) / 2
    bounds = f"{{0}} BETWEEN {_round_bound(low, median, math.floor)} AND {_round_bound(high, median, math.ceil)}"
    return Candidate.on_measures(
        "range", [measure], measure.unless_none("{0}") + bounds
    )


def _round_bound(bound: float, median: float, round_fn: Callable[[float], int]) -> str:
    """Round and format a bound, with precision based on its magnitude and its distance from the median."""
    magnitude = min(abs(bound - median), abs(bound))
    step = 10.0 ** (math.floor(math.log10(magnitude)) - 1) if magnitude else 1.0
    return f"{round_fn(bound / step) * step:.12g}"


def _generate_order_rules(
    measures: Sequence[Measure], min_support: float
) -> Iterator[Candidate]:
    """Yield ordering rules for pairs of related columns whose percentiles are consistently ordered.

    Columns are related if they overlap too much to be ordered by chance, or if both hold years and one is a date.
    """
    for lower, upper in permutations(measures, 2):
        has_overlap = (
            np.greater.outer(lower.percentiles, upper.percentiles).mean()
            > 1 - min_support
        )
        are_years = (
            (lower.is_date or upper.is_date) and lower.holds_years and upper.holds_years
        )
        if (lower.percentiles <= upper.percentiles).mean() >= min_support and (
            has_overlap or are_years
        ):
            yield Candidate.on_measures(
                "order", [lower, upper], upper.unless_none("{1}") + "{0} <= {1}"
            )


def _sums(measures: Sequence[Measure]) -> Iterator[Candidate]:
    """Yield sum rules where the means of two columns add up to that of a third and neither addend is negligible."""
    for addends in combinations(measures, 2):
        mean_a, mean_b = (addend.mean for addend in addends)
        for total in measures:
            if abs(mean_a + mean_b - total.mean) < min(
                abs(mean_a) / 4, abs(mean_b) / 4, abs(total.mean) / 50
            ):
                yield Candidate.on_measures(
                    "sum", [*addends, total], "abs({0} + {1} - {2}) <= 1e-5 * abs({2})"
                )

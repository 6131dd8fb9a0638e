"""Document- and host-level quality filtering, using only built-in Spark functions.

Each document is checked against a set of rules. Failures are then aggregated by host, and each
host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts. If the
smoothed rate still exceeds the threshold, all of the host's documents are rejected. Smoothing keeps
a small host from being rejected for one or two bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from shelfspark.functions.text import (
    ColumnOrName,
    as_column,
    true_condition_names,
    empty_if_null,
)
from shelfspark.llm.columns import WORD_PATTERN, bind, index_range, array_sum, words
from shelfspark.llm.rows import (
    ROW_KEY,
    select_with_row_key,
    scratch_tables,
    row_struct,
    exclude_rows,
)
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document or host exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_mean_word_length: int = 30
    max_host_failure_rate: float = 0.6

    def broken(self) -> dict[str, Column]:
        """Map each rule to its failure condition over the ``compute_quality_metrics`` fields."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * col("n_lines"),
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior distribution over a host's failure rate."""

    alpha: float
    beta: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (n_failed + self.alpha) / (n_docs + self.alpha + self.beta)


def extract_domain(url: ColumnOrName) -> Column:
    """Return a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_quality_metrics(text: ColumnOrName) -> Column:
    """Return a struct of the metrics used by the quality rules, all 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, and
    ``n_dup_lines`` how many of those duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by 8-grams that occur more than once.
    """

    def build_metrics(tokenized: Column) -> Column:
        lines = tokenized["lines"]
        counts = {
            "n_words": size(tokenized["words"]),
            "word_chars": length(array_join(tokenized["words"], "")),
            "n_symbols": regexp_count(empty_if_null(text), lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokenized["words"]),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        split(empty_if_null(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        build_metrics,
    )


def _count_repeated_words(tokens: Column) -> Column:
    starts = index_range(size(tokens) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(tokens, start + 1, REPEAT_WINDOW)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(duplicate_starts, i + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(duplicate_starts, count_non_overlapping))

    # Most texts have no duplicate n-grams, which hashing proves far more cheaply than sorting.
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    has_duplicate_hashes = bind(
        hashes, lambda values: size(array_distinct(values)) < size(values)
    )
    exact_count = bind(
        bind(sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return when(has_duplicate_hashes, exact_count).otherwise(0)


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``n_failed`` and ``n_docs`` counts.

    Uses the method of moments (Kleinman, 1973). The more overdispersed the hosts' failure rates
    are, the weaker the prior is.
    """
    n = col("n_docs").cast("double")
    k = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = host_stats.agg(
        F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
    ).first()
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    excess_dispersion = squared_rates - n_failed * mean - variance * (n_hosts - 1)
    max_dispersion = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    is_overdispersed = excess_dispersion > 0 and max_dispersion > 0
    strength = (
        max_dispersion / excess_dispersion - 1 if is_overdispersed else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Return each row's quality metrics, ``failed_rules``, host-level results and ``kept`` flag.

    The host-level results are ``host_failure_rate`` and ``host_rejected``. Rows with a null host
    are evaluated on their text alone and have a null rate. Null and empty texts fail as too short.
    Duplicate rows are each counted. Other columns are ignored, and empty input yields empty output.
    """
    metrics = select_with_row_key(
        docs,
        as_column(host).alias("host"),
        inline(array(compute_quality_metrics("text"))),
    )
    has_failed = size("failed_rules") > 0
    with scratch_tables() as materialize:
        rule_results = materialize(
            metrics.withColumn("failed_rules", true_condition_names(rules.broken()))
        )
        aggregations = [
            F.count("*").alias("n_docs"),
            count_if(has_failed).alias("n_failed"),
        ]
        host_stats = materialize(
            rule_results.dropna(subset="host").groupBy("host").agg(*aggregations)
        )
        smoothed_rate = fit_prior(host_stats).shrink(col("n_failed"), col("n_docs"))
        with_host_rate = lookup(
            rule_results,
            host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
            ["host"],
        )
        exceeds_max_rate = col("host_failure_rate") > rules.max_host_failure_rate
        is_host_rejected = coalesce(exceeds_max_rate, lit(False))
        flag_columns = {
            "host_rejected": is_host_rejected,
            "kept": ~has_failed & ~is_host_rejected,
        }
        return checkpoint(with_host_rate.withColumns(flag_columns))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: ColumnOrName = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected = (
        evaluate_quality(docs, rules, host)
        .filter(~col("kept"))
        .select(*ROW_KEY, "host")
    )
    rows = select_with_row_key(docs, as_column(host).alias("host"), row_struct())
    return exclude_rows(rows, rejected).select("row.*")

"""Rule-based quality filtering for documents and their hosts.

A host whose documents mostly fail the rules is a low-quality source, even for the documents that pass.
Raw failure rates are noisy for hosts with few documents, so each rate is shrunk towards the corpus mean
using a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.expressions import let, total, remove_chars, words
from tenderlens.llm.rows import ROW_KEY, select_documents, apply_row_decisions
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value equal to its threshold passes."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_capital_share: float = 0.5
    # Reject a host if its pass rate is below this fraction of the corpus pass rate.
    min_host_pass_ratio: float = 0.5


def judge_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return each document's quality metrics, ``failed_rules``, host statistics and ``kept`` flag.

    ``base_failed`` flags texts that are too short or repetitive, including null and empty texts.
    A document is kept if it passes every rule and its host is not rejected. The host column may hold URLs
    or plain names. Documents without a host skip the host check, and duplicate rows are counted separately.
    """
    df = select_documents(docs, id_column, text_column, host=host_column)
    metrics_df = df.select(
        "doc_id",
        ROW_KEY,
        extract_domain(F.col("host")).alias("host"),
        F.inline(_compute_text_metrics(F.col("text"))),
    )
    checked_df = materialize(metrics_df).withColumns(_build_failure_columns(rules))
    hosts_df = evaluate_hosts(
        checked_df.select("host", (F.size("failed_rules") > 0).alias("failed")), rules
    )
    joined_df = join_skewed_totals(checked_df, hosts_df, ["host"], "host_documents")
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def drop_rejected(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that pass :func:`judge_documents`, unchanged."""
    return apply_row_decisions(docs, judge_documents(docs, **options), F.col("kept"))


def evaluate_hosts(
    outcomes_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``(host, failed)`` rows into host counts, a smoothed ``host_failure_rate`` and ``host_rejected``."""
    count_exprs = F.count("*").alias("host_documents"), F.count_if("failed").alias(
        "host_failures"
    )
    hosts_df = materialize(outcomes_df.groupBy("host").agg(*count_exprs))
    mean, strength = fit_beta_prior(hosts_df.filter("host IS NOT NULL"))
    failure_rate = (F.col("host_failures") + mean * strength) / (
        F.col("host_documents") + strength
    )
    is_rejected = F.col("host").isNotNull() & (
        1 - failure_rate < rules.min_host_pass_ratio * (1 - mean)
    )
    return hosts_df.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the beta-binomial method of moments (Kleinman, 1973).

    Greater overdispersion in the host failure rates gives a weaker prior.
    """
    n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sum_sq_rates = (
        hosts_df.selectExpr(
            "count(*)",
            "sum(host_documents)",
            "sum(host_failures)",
            "sum(pow(host_documents, 2))",
            "sum(pow(host_failures, 2) / host_documents)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or n_failures in (0, n_docs):
        return mean, max_strength
    chi_squared = (weighted_sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def extract_domain(address: Column) -> Column:
    """Return the host of a URL or plain name, lowercased and without ``www.``, or null if there is none."""
    address = F.lower(F.trim(address.cast("string")))
    host = F.regexp_extract(
        address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    domain = F.when(address.contains("://"), host).otherwise(address)
    return F.nullif(F.regexp_replace(domain, r"^www\.", ""), F.lit(""))


def _compute_text_metrics(text: Column) -> Column:
    """Return a single-element array holding a struct of the metrics used by the quality rules."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(remove_chars(text, SYMBOLS)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.zip_with(F.array(words(text)), F.array(non_blank_lines), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams within a text. Texts without duplicates skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return total(
            F.transform(strides, lambda stride: F.least(stride, F.lit(REPEAT_WINDOW)))
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda text, i: F.struct(text.alias("words"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    positions = F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1)
    all_ngrams = F.transform(
        positions, lambda start: F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(all_ngrams, count_from_ngrams)
    ).otherwise(0)


def _build_failure_columns(rules: QualityRules) -> dict[str, Column]:
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    min_length, max_length = rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repetition": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~word_chars.between(min_length * n_words, max_length * n_words),
        "capitals": F.col("n_capitals") > rules.max_capital_share * word_chars,
    }
    names = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return {
        "base_failed": violations["too_short"] | violations["repetition"],
        "failed_rules": F.array_compact(names),
    }

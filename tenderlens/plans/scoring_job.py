"""The scoring job: clean the raw layer, score every award, and write the processed and curated layers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenderlens.functions.money import MONEY, MONEY_TOTAL
from tenderlens.operators import scoring
from tenderlens.operators.cleaning import clean_awards, cleaning_counts
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import LAYER_SCHEMA, SCORED_AWARD_SCHEMA
from tenderlens.session import (
    JOIN_SETTINGS,
    estimate_size_bytes,
    get_unset_settings,
    sql_settings,
)
from tenderlens.sources import files
from tenderlens.sources.datasets import Commit, Dataset
from tenderlens.sources.scratch import materialize

log = logging.getLogger(__name__)

_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 64 << 20
# Enough shuffle partitions that each gets only a few award dates, even with years of data.
_TARGET_DATE_PARTITIONS = 200
# Parquet min/max statistics compare every string value, including repeats, and enable no data skipping in unsorted files.
_DISABLE_STRING_STATS_OPTIONS = {"parquet.size.statistics.enabled": "false"} | {
    f"parquet.column.statistics.enabled#{field.name}": "false"
    for field in LAYER_SCHEMA
    if field.dataType == StringType()
}
_SCORE_COUNT_EXPRS = [
    f"count_if(anomaly_score = {score}) AS score_{score}" for score in range(4)
]


@dataclass(frozen=True)
class ScoringReport:
    """Row counts at each stage of a run. ``rows_per_score`` is indexed by score, 0 to 3."""

    rows_read: int
    rows_cleaned: int
    rows_scored: int
    rows_anomalous: int
    rows_per_score: tuple[int, ...]

    def metrics(self) -> dict[str, int]:
        """Return the row counts keyed by metric name."""
        stage_counts = {
            name: count
            for name, count in vars(self).items()
            if name != "rows_per_score"
        }
        return stage_counts | {
            f"score_{score}": count for score, count in enumerate(self.rows_per_score)
        }


def open_layer(spark: SparkSession, folder: str) -> Dataset:
    """Open the processed or curated layer at ``folder``: scored awards as Parquet, partitioned by award date."""
    return Dataset(spark, folder, LAYER_SCHEMA, partition_by="award_date")


def layer_tables(processed: Dataset, curated: Dataset) -> dict[str, Dataset]:
    """Return both layers keyed by SQL table name."""
    return {"contracts": processed, "anomalies": curated}


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Read a layer for reports and the warehouse. Also supports plain Parquet from a legacy scoring job."""
    if (layer := open_layer(spark, folder)).is_written():
        return layer.read()
    if not any(files.glob_paths_descending(spark, f"{folder}/award_date=*")):
        raise FileNotFoundError(f"No scored awards at {folder}")
    # Legacy files store amounts only as doubles. A synthetic count of one million preserves the mean's sub-cent precision.
    return (
        spark.read.schema(SCORED_AWARD_SCHEMA)
        .parquet(folder)
        .selectExpr(
            "*",
            "contract_id AS object_key",
            f"cast(award_amount AS {MONEY}) AS exact_amount",
            f"cast(agency_90day_avg * 1000000 AS {MONEY_TOTAL}) AS window_total",
            "1000000L AS window_count",
        )
    )


def rebalance_by_award_date(rows: DataFrame) -> DataFrame:
    """Cluster rows by award date for writing. Rebalancing splits skewed dates across several tasks."""
    return rows.hint("rebalance", "award_date")


def write_processed(
    awards: DataFrame,
    processed: Dataset,
    rules: Rules = DEFAULT_RULES,
    append: bool = False,
    run_id: str | None = None,
    score_observation: Observation | None = None,
) -> Commit:
    """Score cleaned awards into the processed layer. ``score_observation`` counts them in the final stage, once per task."""
    if commit := run_id and processed.find(run_id):
        processed.tidy()
        return commit
    # Add flags after the shuffle, because this step multiplies the rows under literal semantics.
    scored = scoring.with_flags(_with_baselines_by_date(awards, rules), rules)
    if score_observation:
        scored = scored.observe(score_observation, *map(F.expr, _SCORE_COUNT_EXPRS))
    settings = JOIN_SETTINGS | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            _target_task_bytes(awards, rules)
        )
    }
    if rules.semantics == "literal":
        # Limit the dates per task so that each of the many small tasks writes only a few files.
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            _estimate_date_partitions(awards)
        )
        settings |= _DISABLE_STRING_STATS_OPTIONS
    with sql_settings(
        awards.sparkSession, get_unset_settings(awards.sparkSession, settings)
    ):
        return (processed.append if append else processed.replace)(scored, run_id)


def _with_baselines_by_date(awards: DataFrame, rules: Rules) -> DataFrame:
    """Return the awards joined with their baselines and clustered by date."""
    if rules.semantics == "literal":
        return rebalance_by_award_date(scoring.with_baselines(awards, rules))
    daily_baselines = materialize(scoring.compute_agency_baselines(awards, rules))
    date_counts = daily_baselines.groupBy("award_date").sum("day_count")
    return scoring.join_baselines_by_date(
        awards,
        scoring.compute_vendor_baselines(awards, rules),
        daily_baselines,
        date_counts,
    )


def _estimate_date_partitions(awards: DataFrame) -> int:
    """Return the session's shuffle partition count, raised towards ``_TARGET_DATE_PARTITIONS`` as the input grows."""
    partitions_by_size = min(
        estimate_size_bytes(awards) // (256 << 10), _TARGET_DATE_PARTITIONS
    )
    return max(
        partitions_by_size,
        int(awards.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _target_task_bytes(awards: DataFrame, rules: Rules) -> int:
    """Return the size above which a date is split: input bytes per core (clamped), or the minimum if rows fan out."""
    if rules.semantics == "literal":
        return _MIN_TASK_BYTES
    bytes_per_core = (
        estimate_size_bytes(awards)
        // awards.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)


def write_curated(
    scored: DataFrame,
    curated: Dataset,
    rules: Rules = DEFAULT_RULES,
    append: bool = False,
    run_id: str | None = None,
    from_layer: bool = False,
) -> Commit:
    """Write the flagged awards to the curated layer. If there are none, no data file is written.

    Set ``from_layer`` to skip the shuffle for awards read from a layer, which are already clustered by date.
    """
    flagged = scored.filter(scoring.is_flagged(rules))
    return (curated.append if append else curated.replace)(
        flagged if from_layer else rebalance_by_award_date(flagged), run_id
    )


def write_layers(
    raw: DataFrame,
    processed: Dataset,
    curated: Dataset,
    rules: Rules = DEFAULT_RULES,
    append: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Clean and score raw records, write both layers, and return this run's rows from the processed layer."""
    written = processed.read_commit(
        write_processed(clean_awards(raw), processed, rules, append, run_id)
    )
    write_curated(written, curated, rules, append, run_id, from_layer=True)
    return written


def run_scoring(
    raw: DataFrame,
    processed_folder: str,
    curated_folder: str,
    rules: Rules = DEFAULT_RULES,
    append: bool = False,
    run_id: str | None = None,
) -> ScoringReport:
    """Score all of ``raw``, write both layers, and report the number of rows read and written.

    A new award changes its vendor's mean, which affects the scores of older awards. A run therefore
    scores everything and overwrites the layers. With ``append`` it appends to the output of earlier runs
    instead. A restart with the same ``run_id`` skips the layers that were already written.
    """
    processed, curated = (
        open_layer(raw.sparkSession, folder)
        for folder in (processed_folder, curated_folder)
    )
    is_restart = run_id and processed.find(run_id)
    is_literal = rules.semantics == "literal"
    # An observation copies every full row. When rows fan out, it is cheaper to count from one column of the written files.
    score_observation = None if is_literal else Observation()
    commit = write_processed(
        clean_awards(raw), processed, rules, append, run_id, score_observation
    )
    written = processed.read_commit(commit)
    write_curated(written, curated, rules, append, run_id, from_layer=True)

    # The observation has no metrics if the write was skipped or Spark found it to be empty.
    partition_glob = f"{processed.folder(commit)}/award_date=*"
    if (
        is_literal
        or is_restart
        or not any(files.glob_paths_descending(raw.sparkSession, partition_glob))
    ):
        score_counts = tuple(written.selectExpr(*_SCORE_COUNT_EXPRS).first())
    else:
        score_counts = tuple(score_observation.get.values())
    # Scoring changes the row count only under literal semantics. Otherwise the files' own row counts are enough.
    rows_read, rows_cleaned = (
        cleaning_counts(raw).first() if is_literal else (raw.count(), sum(score_counts))
    )
    report = ScoringReport(
        rows_read,
        rows_cleaned,
        sum(score_counts),
        sum(score_counts[rules.flag_score :]),
        score_counts,
    )
    log.info("Scored into %s: %s", processed.root, report.metrics())
    return report

"""Producer job that converts saved feed pages into award messages keyed by agency."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.feed import (
    DEFAULT_SOURCE,
    build_keyed_messages,
    publishable_awards,
)
from tenderlens.schemas import MESSAGE_SCHEMA
from tenderlens.sources.datasets import Dataset

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """The message count and output folder of a producer run."""

    messages_sent: int
    folder: str


def open_outbox(spark: SparkSession, path: str) -> Dataset:
    """Open the dataset of messages published to ``path``, stored in one subfolder per run and shard."""
    return Dataset(spark, path, MESSAGE_SCHEMA, partition_by="shard")


def publish(
    pages: DataFrame,
    outbox_path: str,
    source: str = DEFAULT_SOURCE,
    num_shards: int = 4,
    run_id: str | None = None,
) -> PublishResult:
    """Publish the awards in ``pages``, skipping invalid pages and amounts. Idempotent for a given ``run_id``."""
    outbox = open_outbox(pages.sparkSession, outbox_path)
    commit = outbox.append(
        build_keyed_messages(publishable_awards(pages, source), num_shards), run_id
    )
    result = PublishResult(outbox.read_commit(commit).count(), outbox.folder(commit))
    log.info("Sent %d messages to %s", *result)
    return result

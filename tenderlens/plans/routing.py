"""Jobs that separate valid from invalid input. Each parses its input once and writes both outputs in one commit."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tenderlens.operators.raw_objects import parse_records
from tenderlens.operators.validation import explode_batches, validate
from tenderlens.schemas import RAW_FIELDS, RAW_PARTITION_COLUMNS
from tenderlens.sources.datasets import Dataset


class RoutingResult(NamedTuple):
    """The rows in the ``route=accepted`` and ``route=rejected`` partitions."""

    accepted: DataFrame
    rejected: DataFrame


def route_messages(batches: DataFrame, folder: str) -> RoutingResult:
    """Validate delivered batches. Keep ``payload`` for accepted messages and the original ``data`` for rejected ones."""
    validated = validate(explode_batches(batches)).selectExpr(
        "batch_id",
        "record_index",
        "received_at",
        "shard",
        "sequence_number",
        "is_valid",
        "error_code",
        "error_field",
        "message",
        "if(is_valid, payload, NULL) AS payload",
        "if(is_valid, NULL, data) AS data",
    )
    return _write_routes(validated, "is_valid", folder)


def route_raw_objects(objects: DataFrame, folder: str) -> RoutingResult:
    """Parse raw objects with the declared schema. Corrupt objects are quarantined with their key and ``body``."""
    records = parse_records(objects).selectExpr(
        "object_key",
        *RAW_PARTITION_COLUMNS,
        "is_corrupt",
        *RAW_FIELDS,
        "if(is_corrupt, body, NULL) AS body",
    )
    return _write_routes(records, "NOT is_corrupt", folder)


def _write_routes(rows: DataFrame, accept_condition: str, folder: str) -> RoutingResult:
    routed = rows.selectExpr(
        "*", f"if({accept_condition}, 'accepted', 'rejected') AS route"
    )
    output = Dataset(rows.sparkSession, folder, routed.schema, partition_by="route")
    stored = output.read_commit(output.replace(routed))
    return RoutingResult(
        *(
            stored.filter(f"route = '{route}'").drop("route")
            for route in RoutingResult._fields
        )
    )

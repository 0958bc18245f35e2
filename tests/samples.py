"""Builders for small test inputs. All names, amounts and corrupted text in the tests are synthetic."""

import base64
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.operators.cleaning import clean_awards
from tenderlens.schemas import INPUT_TABLE_SCHEMAS

# Pass this sentinel as a field's value to omit the field.
ABSENT = object()


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema),
        StructType.fromDDL(INPUT_TABLE_SCHEMAS.get(schema, schema)),
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_raw_award(key, agency="A", vendor="V", day="2026-01-05", amount=100, **fields):
    """Build a raw award record. The contract ID is ``key`` unless overridden in ``fields``."""
    return {
        "object_key": key,
        "contract_id": key,
        "agency_name": agency,
        "vendor_name": vendor,
        "award_date": day,
        "award_amount": None if amount is None else str(amount),
        "contract_type": "ORDER",
        "naics_code": "123456",
        "ingestion_timestamp": "2026-05-05T10:00:00",
        "landed_on": date(2026, 5, 5),
        "shard": "s1",
        **fields,
    }


def make_cleaned_df(spark, raw_awards):
    return clean_awards(make_df(spark, raw_awards, "raw_awards"))


def _drop_absent_fields(fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


def payload(**fields):
    """Return an award message as JSON, with ``fields`` overriding the valid defaults."""
    award = {
        "contract_id": "C1",
        "vendor_name": "V",
        "award_amount": 100.5,
        "agency_name": "A",
        "award_date": "2026-05-05",
        "contract_type": "ORDER",
        "naics_code": "123456",
        "ingestion_timestamp": "2026-05-05T10:00:00",
        "source": "awards.example",
    }
    return json.dumps(_drop_absent_fields(award | fields), ensure_ascii=False)


def encoded(content):
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def make_message(sequence_number, data=ABSENT, shard="s1", **fields):
    """Build a Kinesis event record. ``data`` defaults to a base64-encoded payload built from ``fields``."""
    data = encoded(payload(**fields)) if data is ABSENT else data
    body = {
        "partition_key": shard,
        "sequence_number": str(sequence_number),
        "data": data,
    }
    return {"event_id": f"{shard}:{sequence_number}", "kinesis": body}


def make_batch(batch_id, received_at, *messages):
    return {
        "batch_id": batch_id,
        "received_at": datetime.fromisoformat(received_at),
        "records": list(messages),
    }


def feed_award(changes=None):
    award = {
        "Award ID": "C1",
        "Recipient Name": "V",
        "Award Amount": 100.5,
        "Awarding Agency": "A",
        "Award Date": "2026-05-01",
        "Contract Award Type": "ORDER",
        "NAICS Code": "123456",
    }
    return _drop_absent_fields(award | (changes or {}))


def page(
    fetch_id,
    body,
    page_no=1,
    http_status=200,
    producer_id=1,
    fetched_at="2026-05-05T10:00:00",
):
    """Build a stored API response. If ``body`` is a list, wrap it in a JSON page as the results."""
    text = (
        json.dumps({"results": body, "page_metadata": {"total": 3}})
        if isinstance(body, list)
        else body
    )
    return {
        "fetch_id": fetch_id,
        "producer_id": producer_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "page_no": page_no,
        "http_status": http_status,
        "body": text,
    }

"""Test data builders. Unspecified columns default to null."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmarket.schemas import TABLES, Table

START = datetime(2025, 9, 1, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def salary(
    min_salary: float | None, max_salary: float | None, currency: str | None
) -> dict:
    return {"from": money(min_salary), "to": money(max_salary), "currency": currency}


def posting(
    seq: int,
    id: str | None,
    name: str | None = None,
    company: str | None = None,
    website: str | None = None,
    place: str | None = None,
    skills: Sequence[str | None] | None = None,
    **fields,
) -> dict:
    return {
        "seq": seq,
        "fetched_at": START,
        "id": id,
        "name": name,
        "employer": (
            {"name": company, "alternate_url": website} if company is not None else None
        ),
        "area": {"name": place} if place is not None else None,
        "key_skills": None if skills is None else [{"name": skill} for skill in skills],
        **fields,
    }


def page(
    seq: int,
    crawl_id: int,
    page_number: int,
    ids: Sequence[str | None] | None,
    **fields,
) -> dict:
    return {
        "seq": seq,
        "crawl_id": crawl_id,
        "page": page_number,
        "fetched_at": START,
        "http_status": 200,
        "items": None if ids is None else [{"id": id} for id in ids],
        **fields,
    }


def response(
    seq: int, crawl_id: int, vacancy_id: str, body: dict | str | None, **fields
) -> dict:
    return {
        "seq": seq,
        "crawl_id": crawl_id,
        "vacancy_id": vacancy_id,
        "fetched_at": START,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def snapshot(snapshot_id: int, body: list | str | None) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {"snapshot_id": snapshot_id, "fetched_at": START, "body": text}


def vacancy(h_id: int, pay: tuple = (None, None, None), **columns) -> dict:
    min_salary, max_salary, currency = pay
    salary_fields = {
        "min_salary": money(min_salary),
        "max_salary": money(max_salary),
        "currency": currency,
    }
    return {"h_id": h_id, **salary_fields, **columns}


def arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, table: Table, rows: Sequence[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table.schema, rows), path)


def write_table_folder(folder: Path, **rows: Sequence[dict | tuple]) -> str:
    """Write every table as a Parquet file. Unspecified tables are empty."""
    for name, table in TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", table, rows.get(name, []))
    return str(folder)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )

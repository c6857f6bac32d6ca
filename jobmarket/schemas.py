"""Schemas of the landing, warehouse and reference tables, plus the warehouse constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema and, for warehouse tables, the constraints a database would enforce."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        return self.primary_key + self.not_null


def document_fields(amount: DataType = MONEY) -> dict[str, DataType]:
    """Return the fields read from a vacancy document; ``amount`` is the salary bounds' type."""
    return {
        "id": TEXT,
        "name": TEXT,
        "published_at": TEXT,
        "employer": build_struct(name=TEXT, alternate_url=TEXT),
        "area": build_struct(name=TEXT),
        "salary": build_struct(**{"from": amount, "to": amount, "currency": TEXT}),
        "key_skills": ArrayType(build_struct(name=TEXT)),
        "professional_roles": ArrayType(build_struct(name=TEXT)),
        "specializations": ArrayType(build_struct(profarea_name=TEXT, name=TEXT)),
    }


# Crawler landing tables. `seq` is the arrival order; rows with the same `seq` are duplicates.

POSTINGS = Table(
    "postings", build_struct(seq=LONG, fetched_at=TIMESTAMP, **document_fields())
)

SEARCH_PAGES = Table(
    "search_pages",
    build_struct(
        seq=LONG,
        crawl_id=LONG,
        page=INT,
        max_pages=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        pages=INT,
        items=ArrayType(build_struct(id=TEXT)),
    ),
)

DETAIL_RESPONSES = Table(
    "detail_responses",
    build_struct(
        seq=LONG,
        crawl_id=LONG,
        vacancy_id=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
)

AREA_TREES = Table(
    "area_trees", build_struct(snapshot_id=LONG, fetched_at=TIMESTAMP, body=TEXT)
)

# Warehouse tables. Maximum lengths are in code points.

COMPANIES = Table(
    "companies",
    build_struct(id=LONG, name=TEXT, website=TEXT),
    primary_key=("id",),
    not_null=("name",),
    max_lengths={"name": 255, "website": 500},
)

LOCATIONS = Table(
    "locations",
    build_struct(id=LONG, country=TEXT, city=TEXT),
    primary_key=("id",),
    not_null=("country",),
    max_lengths={"country": 100, "city": 100},
)

SKILLS = Table(
    "skills",
    build_struct(id=LONG, name=TEXT),
    primary_key=("id",),
    not_null=("name",),
    unique=("name",),
    max_lengths={"name": 255},
)

VACANCIES = Table(
    "vacancies",
    build_struct(
        h_id=LONG,
        title=TEXT,
        position=TEXT,
        category=TEXT,
        publish_date=DATE,
        company=TEXT,
        skills=TEXT,
        country=TEXT,
        location=TEXT,
        min_salary=MONEY,
        max_salary=MONEY,
        currency=TEXT,
    ),
    primary_key=("h_id",),
    max_lengths={
        "title": 500,
        "position": 255,
        "category": 255,
        "company": 255,
        "country": 100,
        "location": 100,
        "currency": 10,
    },
)

VACANCY_SKILL = Table(
    "vacancy_skill",
    build_struct(h_id=LONG, skill_id=LONG),
    primary_key=("h_id", "skill_id"),
    not_null=("h_id", "skill_id"),
    foreign_keys={"h_id": VACANCIES, "skill_id": SKILLS},
)

# Manually maintained reference tables.

DICTIONARIES = Table(
    "dictionaries", build_struct(dictionary=TEXT, source=TEXT, target=TEXT)
)

SKILL_TAXONOMY = Table("skill_taxonomy", build_struct(name=TEXT, skill_type=TEXT))

CURRENCY_RATES = Table(
    "currency_rates",
    build_struct(currency=TEXT, valid_from=DATE, usd_per_unit=DecimalType(12, 9)),
)

TITLE_LABELS = Table(
    "title_labels", build_struct(label_id=LONG, title=TEXT, standard_position=TEXT)
)

# In load order: each table comes after the tables its foreign keys reference.
WAREHOUSE_TABLES = (COMPANIES, LOCATIONS, SKILLS, VACANCIES, VACANCY_SKILL)

TABLES = {
    table.name: table
    for table in (
        POSTINGS,
        SEARCH_PAGES,
        DETAIL_RESPONSES,
        AREA_TREES,
        *WAREHOUSE_TABLES,
        DICTIONARIES,
        SKILL_TAXONOMY,
        CURRENCY_RATES,
        TITLE_LABELS,
    )
}

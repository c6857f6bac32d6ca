"""Expressions that map vacancy document fields to warehouse columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.text import clean_text, null_if_empty, strip

DEFAULT_COUNTRY = "Uzbekistan"

# Eighteen digits always fit in a BIGINT.
VACANCY_ID_PATTERN = r"\A[0-9]{1,18}\z"
BRACKETED_TEXT_PATTERN = r"\([^)]*+\)|\[[^\]]*+\]"
LEADING_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_vacancy_id(text: Column) -> Column:
    """Check whether an id is a valid key; never null. A plain cast would accept signs and padding."""
    return text.isNotNull() & text.rlike(VACANCY_ID_PATTERN)


def position(title: Column) -> Column:
    """Remove (...) and [...] from a cleaned title, falling back to the title if nothing remains."""
    return F.coalesce(
        null_if_empty(F.trim(F.regexp_replace(title, BRACKETED_TEXT_PATTERN, ""))),
        title,
    )


def category(roles: Column, specializations: Column) -> Column:
    """Return the first role's name, even if missing. Legacy documents use specializations instead."""
    specialization = F.get(specializations, 0)
    return clean_text(
        F.when(F.size(roles) > 0, F.get(roles, 0)["name"]).otherwise(
            F.coalesce(
                null_if_empty(specialization["profarea_name"]), specialization["name"]
            )
        )
    )


def publish_date(published_at: Column) -> Column:
    """Return the local date as written, or null. Parsing as a timestamp could shift it by a day."""
    return F.regexp_extract(published_at, LEADING_DATE_PATTERN, 0).try_cast("date")


def split_country_and_city(
    area_name: Column, default_country: str = DEFAULT_COUNTRY
) -> tuple[Column, Column]:
    """Split ``Country, City, ...`` into non-null country and city columns.

    A name without a comma is treated as a city in ``default_country``.
    """
    name = F.coalesce(area_name, F.lit(""))
    country = F.when(name.contains(","), strip(F.substring_index(name, ",", 1)))
    city = strip(F.substring_index(F.substring_index(name, ",", 2), ",", -1))
    return country.otherwise(default_country), city


def skill_name(text: Column) -> Column:
    """Normalize a skill name: strip, lowercase, and replace en and em dashes with hyphens."""
    hyphen = F.lit("-")
    return F.replace(
        F.replace(F.lower(strip(text)), F.lit("–"), hyphen), F.lit("—"), hyphen
    )


def extract_skill_names(key_skills: Column) -> Column:
    """Return normalized skill names in order, keeping duplicates and dropping nulls and blanks."""
    return F.filter(
        F.transform(key_skills["name"], skill_name), lambda name: name != ""
    )

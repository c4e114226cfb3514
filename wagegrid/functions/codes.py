"""Occupation codes and the series ids built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagegrid import schemas


def clean_code(code: Column) -> Column:
    """The code without hyphens, left-padded with zeros to at least six
    characters; longer codes are never truncated."""
    bare = F.regexp_replace(code, "-", "")
    return F.lpad(bare, F.greatest(F.length(bare), F.lit(6)), "0")


def series_id(code: Column, suffix: str) -> Column:
    """Series id of one measure for an occupation code."""
    return F.concat(F.lit(schemas.SERIES_PREFIX), clean_code(code), F.lit(suffix))


def employment_series_id(code: Column) -> Column:
    return series_id(code, schemas.EMPLOYMENT_SUFFIX)


def mean_wage_series_id(code: Column) -> Column:
    return series_id(code, schemas.MEAN_WAGE_SUFFIX)


def median_wage_series_id(code: Column) -> Column:
    return series_id(code, schemas.MEDIAN_WAGE_SUFFIX)


def series_measure(sid: Column) -> Column:
    """The measure a series id stands for, by its suffix; null for others."""
    return (F.when(sid.endswith(schemas.EMPLOYMENT_SUFFIX), F.lit("employment"))
            .when(sid.endswith(schemas.MEAN_WAGE_SUFFIX), F.lit("mean_wage"))
            .when(sid.endswith(schemas.MEDIAN_WAGE_SUFFIX), F.lit("median_wage")))


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")

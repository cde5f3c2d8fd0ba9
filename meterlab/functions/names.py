"""Normalisation and validation of free-text names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model names become directory names in the prediction store, so only these characters pass.
MODEL_NAME_PATTERN = r"^[A-Za-z0-9_.-]+\z"


def model_name_is_valid(name: Column) -> Column:
    """True when a model name is safe as a path part: letters, digits, '_', '-', '.', not . or .."""
    return (
        F.coalesce(name.rlike(MODEL_NAME_PATTERN), F.lit(False))
        & ~name.isin(".", "..")
    )


def tariff_group(tariff: Column) -> Column:
    """Canonical tariff: trimmed, lower-cased, runs of spaces or hyphens as one '_'.

    NULL or empty tariffs fall in 'unknown', so case, padding and '-' versus ' ' spellings of one
    tariff land in one group.
    """
    norm = F.regexp_replace(F.lower(F.trim(tariff)), r"[ \-]+", "_")
    return F.when(norm.isNull() | (norm == ""), F.lit("unknown")).otherwise(norm)

"""Merging the applicant and bureau files into one application table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quality import first_loaded
from riskframe.sources.tables import APPLICANT_COLUMNS, BUREAU_MEASURES

#: Column order of the merged application table.
MERGED_COLUMNS = APPLICANT_COLUMNS + BUREAU_MEASURES


def labelled_first_loads(df: DataFrame, key: str = "application_id") -> DataFrame:
    """Each id's first-loaded row, kept only when that row carries a label.

    The first row is chosen before the label filter, so an id whose first
    load is unlabelled disappears even if a later copy has a label.
    """
    return first_loaded(df, key).where(F.col("label").isNotNull())


def merge_applications(applicants: DataFrame, bureau: DataFrame, key: str = "application_id") -> DataFrame:
    """Full outer join of the two sides on the id; the label comes from the applicant side only."""
    a = labelled_first_loads(applicants, key).select(*APPLICANT_COLUMNS)
    b = labelled_first_loads(bureau, key).select(key, *BUREAU_MEASURES)
    return a.join(b, key, "full").select(*MERGED_COLUMNS)


def merge_all_applications(applicants: DataFrame, bureau: DataFrame, key: str = "application_id") -> DataFrame:
    """Like ``merge_applications``, but applications without a label stay; adds when the application was first loaded."""
    a = first_loaded(applicants, key).select(*APPLICANT_COLUMNS, "loaded_at")
    b = first_loaded(bureau, key).select(key, *BUREAU_MEASURES)
    return a.join(b, key, "full").select(*MERGED_COLUMNS, "loaded_at")

"""Every job that has hand-written SQL agrees with it at two scales."""

import os

import pytest

from freightstats import jobs
from freightstats.plans.reference_sql import reference_sql, reference_sql_names

from .compare import compare_with_sql
from .conftest import dataset


# Formatted text is checked in test_presentation.py: a sum within rounding
# error of a half may round either way.
SCALES = [s for s in ("sf0.001", "sf0.01", "odd") if os.path.isdir(dataset(s))]
NAMES = [n for n in reference_sql_names() if n != "format_report_numbers"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", SCALES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = dataset(scale)
    df = getattr(jobs, name)(spark, folder)
    compare_with_sql(df, folder, reference_sql(name), rel=1e-9)

"""Reports stand in the order of their measure, and previews show their first rows."""

import pytest

from freightstats import jobs
from freightstats.plans.presentation import ORDERED_REPORTS

from .conftest import dataset

BY_KEY = {
    "mode_summary": "mode", "mode_counts": "mode_name", "commodity_summary": "sctg", "commodity_avg_miles": "commodity_name",
    "origin_summary": "orig_state", "error_by_mode": "mode", "error_by_origin": "orig_state",
}


@pytest.mark.parametrize("name, column", [*BY_KEY.items(), *((name, spec[1]) for name, spec in ORDERED_REPORTS.items())])
def test_reports_are_sorted(spark, name, column):
    rows = getattr(jobs, name)(spark, dataset("sf0.001")).collect()
    values = [(r[column] is not None, r[column] if r[column] is not None else 0) for r in rows]
    assert len(set(values)) > 3 and values == sorted(values)


def test_previews_are_the_first_rows(spark):
    found = {}
    for r in jobs.report_previews(spark, dataset("sf0.001")).orderBy("report", "position").collect():
        found.setdefault(r.report, []).append(r)
    assert found.keys() == ORDERED_REPORTS.keys()
    for name, (_, measure, label, code) in ORDERED_REPORTS.items():
        want = getattr(jobs, name)(spark, dataset("sf0.001")).collect()[:20]
        assert [(r.position, r.label, r.code, r.n_records) for r in found[name]] == [(k, r[label], r[code] if code else None, r.n_records) for k, r in enumerate(want, 1)]


def test_printed_tables_show_the_reports(spark):
    folder = dataset("sf0.001")
    printed = {(r.grouping, r.code): r for r in jobs.publish_survey_tables(spark, folder).collect()}
    groups = {"mode": ("mode", jobs.mode_summary, jobs.error_by_mode), "commodity": ("sctg", jobs.commodity_summary, jobs.error_by_commodity), "origin": ("orig_state", jobs.origin_summary, jobs.error_by_origin)}
    seen = 0
    for grouping, (key, summary, errors) in groups.items():
        for report, decimals in ((summary, 0), (errors, 2)):
            for row in report(spark, folder).collect():
                text = printed[grouping, None if row[key] is None else str(row[key])]
                seen += decimals == 0
                for name, value in row.asDict().items():
                    if name == "n_records":
                        assert text[name] == value
                    elif name != key:
                        assert text[name] == (None if value is None else f"{value:,.{decimals}f}")
    assert seen == len(printed)

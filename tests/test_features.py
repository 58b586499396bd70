from datetime import date

import pandas as pd
import pytest
from chartsift.plans.features import build_feature_tables
from chartsift.reports.drafts import draft_rule_impact
from tests.support import brute_force
from tests.support.sessions import to_multiset


def collect_tables(tables):
    return [to_multiset(table) for table in tables[:3]]


def test_feature_tables_match_python_reference(spark, odd_site):
    expected = brute_force.compute_feature_rows(*odd_site.extracts(), odd_site.book())
    assert to_multiset(build_feature_tables(spark, odd_site.dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("site_name", ["odd_site", "medium_site"])
def test_draft_impact_matches_diff_of_current_and_draft_runs(spark, request, site_name):
    site = request.getfixturevalue(site_name)
    draft_rule_book = site.book().with_rules(
        brute_force.draft_rules(site.rows("draft_rule_lines"))
    )
    before, after = (
        to_multiset(brute_force.compute_feature_rows(*site.extracts(), rule_book))
        for rule_book in (site.book(), draft_rule_book)
    )
    expected = [("added", *row) for row in (after - before).elements()]
    expected += [("removed", *row) for row in (before - after).elements()]
    assert expected
    assert to_multiset(draft_rule_impact(spark, site.dir)) == to_multiset(expected)

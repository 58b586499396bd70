from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from chartsift.operators.cleaning import clean
from chartsift.plans.features import build_feature_tables
from chartsift.plans.feed import (
    build_historical_dataset,
    build_index_dataset,
    build_features_from_feed,
)
from tests.support.sessions import to_multiset
from tests.support.sites import RULE_TABLES, Site


def test_feed_extracts_are_valid_input_for_feature_pipeline(spark, odd_site, tmp_path):
    site = Site(tmp_path).copy(odd_site, *RULE_TABLES)
    build_index_dataset(spark, odd_site.dir, site.dir)
    build_historical_dataset(spark, odd_site.dir, site.dir)
    assert to_multiset(build_feature_tables(spark, site.dir)) == to_multiset(
        build_features_from_feed(spark, odd_site.dir)
    )

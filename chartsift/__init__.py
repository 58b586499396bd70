"""Turn clinical notes into encounter-level mental-health feature tables with Apache Spark."""

import sys

from pyspark import cloudpickle

from chartsift.functions.cleaning import python_cleaner
from chartsift.operators.features import FeatureTables, build_features
from chartsift.operators.hits import annotate
from chartsift.rules import (
    STANDARD_LABEL_RULES,
    CleaningStep,
    LabelRule,
    ReportingCleaner,
    Rule,
    RuleBook,
)
from chartsift.schema import InputError
from chartsift.session import get_session
from chartsift.sources.rule_files import read_rules
from chartsift.sources.warehouse import Warehouse

# Pickle the few helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "STANDARD_LABEL_RULES",
    "CleaningStep",
    "FeatureTables",
    "InputError",
    "LabelRule",
    "ReportingCleaner",
    "Rule",
    "RuleBook",
    "Warehouse",
    "annotate",
    "build_features",
    "get_session",
    "python_cleaner",
    "read_rules",
]

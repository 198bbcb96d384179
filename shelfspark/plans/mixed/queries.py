"""Demand models with heterogeneous consumer preferences for price and flavor.

A model that is not identified by the data is logged as rejected and returns no rows.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfspark.models import logit
from shelfspark.plans.inputs import POOLED, UPC, load_curated_sales, build_named_panel
from shelfspark.session import run_concurrently, union_with_labels
from shelfspark.sources.storage import create_small_dataframe

log = logging.getLogger(__name__)

# Grid of standard deviations for each random coefficient, used to profile the objective.
PROFILE_SIGMAS = (0.0, 0.5, 1.0)

_FIRM_PREFIX_LENGTHS = {UPC: logit.FIRM_PREFIX_LENGTH}

"""Record linkage for tables of business locations, on Apache Spark."""

import sys

from pyspark import cloudpickle

from placeknit.functions.similarity import indel_score
from placeknit.operators.cleaning import clean_locations
from placeknit.operators.matching import MatchSettings, best_match, match_locations
from placeknit.operators.ranking import with_row_ids
from placeknit.roles import ColumnRoleError, LocationColumns
from placeknit.session import build_session

__all__ = [
    "ColumnRoleError",
    "LocationColumns",
    "MatchSettings",
    "best_match",
    "build_session",
    "clean_locations",
    "indel_score",
    "match_locations",
    "with_row_ids",
]

# Pickle functions by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""The named queries, each a function of a session and a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemill.plans.analytics import queries as analytics
from tunemill.plans.audits import queries as audits
from tunemill.plans.etl import queries as etl
from tunemill.plans.incremental import queries as incremental
from tunemill.plans.models import queries as models
from tunemill.plans.profiling import queries as profiling
from tunemill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (etl, incremental, profiling, audits, analytics, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

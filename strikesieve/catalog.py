"""Registry of the library's named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from strikesieve.analytics import queries as analytics
from strikesieve.audits import queries as audits
from strikesieve.models import queries as models
from strikesieve.plans import queries as plans
from strikesieve.plans import steps
from strikesieve.sketches import queries as sketches
from strikesieve.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, analytics, streaming, sketches, models, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

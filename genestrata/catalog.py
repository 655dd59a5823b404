"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from genestrata.clinical import queries as clinical
from genestrata.expression import queries as expression
from genestrata.network import queries as network
from genestrata.plans import queries as plans
from genestrata.samples import queries as samples
from genestrata.studies import queries as studies

Query = Callable[[SparkSession, str], DataFrame]

# Every public function in these modules is a query, except the shared `load_` helpers.
QUERIES: dict[str, Query] = {
    name: function
    for module in (studies, expression, samples, clinical, network, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith(("_", "load_"))
}

"""Job entry points. Each takes a Spark session and a data directory, and returns its result as a DataFrame.

`data_dir` is a directory of Parquet exports, or a warehouse populated by a refresh. Jobs that write tables also take
`warehouse_dir`, which defaults to the `spark.stallbook.warehouse` setting, or else a new directory under
`spark.checkpoint.dir`. Streaming jobs process the available data and return, unless `every` sets a trigger interval
to keep them running.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

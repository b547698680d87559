"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmap.queries import boundaries, customers, exports, ledger, streams, territories


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in (exports, ledger, customers, boundaries, territories, streams)
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }

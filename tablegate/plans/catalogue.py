"""Registry of the built-in plans."""

from __future__ import annotations

import inspect

from tablegate.plans import (
    customers,
    exports,
    funds,
    ledger,
    loads,
    rules,
    scans,
    streams,
    validation,
)
from tablegate.plans.dataset import Plan

_MODULES = (loads, validation, scans, funds, exports, rules, customers, ledger, streams)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

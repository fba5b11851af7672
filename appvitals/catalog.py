"""Registry of all jobs in the library, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from appvitals.plans.alerts import jobs as alerts
from appvitals.plans.audience import jobs as audience
from appvitals.plans.engagement import jobs as engagement
from appvitals.plans.etl import jobs as etl
from appvitals.plans.experiments import jobs as experiments
from appvitals.plans.ingest import jobs as ingest
from appvitals.plans.models import jobs as models
from appvitals.plans.reports import jobs as reports
from appvitals.streaming import jobs as streaming

# A job takes a SparkSession, the raw table directory, and options that all have defaults.
Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        etl,
        ingest,
        reports,
        alerts,
        audience,
        engagement,
        experiments,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}

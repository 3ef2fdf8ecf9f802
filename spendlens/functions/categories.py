"""Cost categories of the daily report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORAGE_SERVICE = "Cloud Storage"
STORAGE_COST = "Storage Cost"
COMPUTE_COST = "Compute Cost"


def cost_category(service: Column) -> Column:
    """'Storage Cost' for the storage service, matched exactly (case and
    spaces count); everything else, NULL included, is 'Compute Cost'."""
    return F.when(service == F.lit(STORAGE_SERVICE), F.lit(STORAGE_COST)).otherwise(F.lit(COMPUTE_COST))

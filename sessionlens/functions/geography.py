"""Classification of settlements by population size."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive lower population bound of each size class.
CITY_SIZE_THRESHOLDS = {
    "very big city": 5_000_000,
    "big city": 1_000_000,
    "medium city": 60_000,
}
SMALL_CITY = "small city"
UNKNOWN_CITY = "unknown city"


def classify_city_size(
    population: Column, thresholds: Mapping[str, int] = CITY_SIZE_THRESHOLDS
) -> Column:
    """Return the size class for a population, or ``UNKNOWN_CITY`` if it is null."""
    size_class = F.when(population.isNull(), UNKNOWN_CITY)
    for name in sorted(thresholds, key=thresholds.get, reverse=True):
        size_class = size_class.when(population > thresholds[name], name)
    return size_class.otherwise(SMALL_CITY)

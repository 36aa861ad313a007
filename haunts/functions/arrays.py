"""Expressions over arrays of bounded length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, concat, flatten, size, transform


def option_combinations(option_groups: Column) -> Column:
    """Return all non-empty combinations of at most one option from each group.

    ``option_groups`` is an array of groups, each group is an array of options, and each
    option is an array of integers. A combination concatenates its options in order.
    """

    def extend_combinations(acc: Column, options: Column) -> Column:
        extended = transform(
            options,
            lambda option: transform(acc, lambda prefix: concat(prefix, option)),
        )
        return concat(acc, flatten(extended))

    initial = array(array()).cast("array<array<bigint>>")
    return F.filter(
        aggregate(option_groups, initial, extend_combinations),
        lambda combination: size(combination) > 0,
    )

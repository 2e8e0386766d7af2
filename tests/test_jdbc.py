"""Partition settings of the database extract."""

import pytest

from campuslens.sources.jdbc import partition_options


def test_no_partition_settings_is_one_range():
    assert partition_options() == {}


def test_all_four_settings_pass_through():
    opts = partition_options("s_id", 1, 1000, 8)
    assert opts == {"partitionColumn": "s_id", "lowerBound": "1", "upperBound": "1000",
                    "numPartitions": "8"}


@pytest.mark.parametrize("given", [
    {"partition_column": "s_id"},
    {"partition_column": "s_id", "lower_bound": 1},
    {"lower_bound": 1, "upper_bound": 10, "num_partitions": 4},
])
def test_partial_settings_are_rejected(given):
    with pytest.raises(ValueError):
        partition_options(**given)

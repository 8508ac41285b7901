"""Counts that are taken while rows pass by, at no extra pass over them."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class ObservedCounts:
    """``rows`` is the given table. Once an action has read it, ``counted[name]`` says how many met that condition."""

    def __init__(self, df: DataFrame, **conditions: Column):
        self._names = list(conditions)
        self._observation = Observation()
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self.rows = df.observe(self._observation, *counts)

    def __getitem__(self, name: str) -> int:
        # If the planner finds that the rows cannot matter, it skips them and reports a row without fields,
        # which the Python accessor cannot convert.
        counts = self._observation._jo.getRow()
        return counts.getLong(self._names.index(name)) if counts.length() else 0

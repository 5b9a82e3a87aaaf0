"""keelpath: moving-object analytics on Spark.

Composable DataFrame operators that load and validate ship position reports, filter them
by period and area, remove GPS jumps, derive motion features, find vessels that come
close in space and time without an all-pairs comparison, score and rank those encounters
and extract the tracks around them.
"""

from keelpath.params import JobParams

__all__ = ["JobParams"]

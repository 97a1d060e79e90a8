"""DataFrame operators for keyed streams and changelog tables."""

from .aggregates import distinct_set, ordered_concat
from .joins import asof_join, interval_join, lookup_join
from .routing import branch_first_match, encode_json
from .running import running
from .tables import latest_by_key
from .windows import hopping, on_time, sliding_counts, stream_time, tumbling, window_bounds

__all__ = ["asof_join", "branch_first_match", "distinct_set", "encode_json", "hopping", "interval_join", "latest_by_key",
           "lookup_join", "on_time", "ordered_concat", "running", "sliding_counts",
           "stream_time", "tumbling", "window_bounds"]

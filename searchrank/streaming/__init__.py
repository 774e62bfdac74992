"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Each job processes all data that has arrived since its last run with the same ``output_dir``, then
returns its table. Every row is counted exactly once, regardless of where a run was interrupted.
The jobs use no watermarks because rows can arrive up to a year late and must still be counted.
"""

from searchrank.streaming.counts import stream_daily_positions, stream_hotel_rates
from searchrank.streaming.ingest import stream_log_ingest
from searchrank.streaming.scoring import stream_scoring_features, stream_top5_ranking
from searchrank.streaming.searches import stream_search_outcomes, stream_trial_ndcg

__all__ = [
    "stream_daily_positions",
    "stream_hotel_rates",
    "stream_log_ingest",
    "stream_scoring_features",
    "stream_search_outcomes",
    "stream_top5_ranking",
    "stream_trial_ndcg",
]
